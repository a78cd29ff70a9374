"""Bootstrap secret detection model for corpora with no labelled findings.

The model is trained on synthetic findings: random strings in common credential formats and typical false positives,
both embedded in context sampled from the corpus vocabulary. None of the generated values is a real credential.
"""

import random
import string
import uuid
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runlens.llm.secrets import forest
from runlens.llm.secrets.candidates import (
    CONTEXT_CHARS,
    BENIGN_KEYWORDS,
    KEY_PREFIXES,
    PASSWORD_KEYWORDS,
    SECRET_KEYWORDS,
    Finding,
)
from runlens.session import new_scratch_path

# Common source code and placeholder terms that a prose corpus may not contain.
CODE_WORDS = (
    "access",
    "api",
    "change",
    "client",
    "config",
    "default",
    "dummy",
    "env",
    "environ",
    "example",
    "factory",
    "get",
    "handler",
    "here",
    "insert",
    "manager",
    "name",
    "placeholder",
    "redacted",
    "request",
    "service",
    "settings",
    "string",
    "user",
    "value",
    "your",
    *SECRET_KEYWORDS,
)

_HEX = "0123456789abcdef"
_ALPHANUMERIC = string.ascii_letters + string.digits
_CONSONANTS = "bcdfghklmnprstvwxz"
_BARE_ASSIGNMENTS = (("{}=", ""), ("{}: ", ""), ("{} ", ""))
_QUOTED_ASSIGNMENTS = (('{} = "', '"'), ('"{}": "', '",'), ("{}='", "'"))
# Sampling weights per path, as (true secret, false positive).
_PATHS = {
    "": (8, 8),
    "web": (4, 4),
    "src/client.py": (3, 3),
    "deploy/.env": (2, 1),
    "config/settings.yaml": (2, 1),
    "docs/readme.md": (1, 2),
    "tests/fixtures/login.json": (1, 2),
    "vendor/packages.lock": (0.2, 2),
}


def train_starter_model(
    docs_df: DataFrame, num_examples: int = 8000
) -> forest.SecretModel:
    """Train on ``num_examples`` synthetic findings, using a dictionary built from all of ``docs_df``."""
    spark = docs_df.sparkSession
    dictionary = list(dict.fromkeys([*forest.get_frequent_words(docs_df), *CODE_WORDS]))
    return forest.train(
        generate_synthetic_findings(spark, dictionary, num_examples),
        dictionary,
        new_scratch_path(spark, "secrets"),
    )


def generate_synthetic_findings(
    spark: SparkSession, dictionary: Sequence[str], num_examples: int, seed: int = 0
) -> DataFrame:
    """Generate ``value, before, after, path, is_secret`` rows, alternating between secrets and false positives."""
    fields = dict.fromkeys(Finding._fields, pa.string()) | {"is_secret": pa.bool_()}

    @F.arrow_udf(
        "value string, before string, after string, path string, is_secret boolean"
    )
    def generate_examples(row_ids: pa.Array) -> pa.Array:
        examples = [
            _ExampleGenerator(f"{seed}:{n}", dictionary).labelled(is_secret=n % 2 == 0)
            for n in row_ids.to_pylist()
        ]
        return pa.array(examples, pa.struct(fields))

    return (
        spark.range(num_examples)
        .select(generate_examples("id").alias("example"))
        .select("example.*")
    )


class _ExampleGenerator:
    def __init__(self, seed: str, dictionary: Sequence[str]):
        self._random = random.Random(seed)
        self._dictionary = dictionary

    def labelled(self, is_secret: bool) -> tuple:
        # Pair each value generator with the contexts in which its output is a secret or a false positive.
        prose = self._in_prose
        secret_keyword = self._after_secret_cue
        benign_keyword = self._after_harmless_cue
        url = self._in_url
        secrets = (
            (
                self._service_key,
                (prose, prose, secret_keyword, benign_keyword, self._in_url_path),
            ),
            (self._hexadecimal, (secret_keyword, secret_keyword, secret_keyword, url)),
            (self._base64, (prose, secret_keyword, secret_keyword, self._in_key_file)),
            (self._password, (secret_keyword, secret_keyword, url)),
            (self._punctuated_password, (secret_keyword, self._as_password)),
            (
                self._pick(self._short_password, self._passphrase),
                (self._as_quoted_password,),
            ),
            (self._pick(self._short_password, self._password), (self._as_password,)),
            (
                self._weak_password,
                (self._as_quoted_password, self._as_password_setting),
            ),
        )
        false_positives = (
            (self._hexadecimal, (prose, benign_keyword, self._in_url_path)),
            (self._base64, (benign_keyword, self._in_url_path)),
            (self._serial_number, (prose, prose, benign_keyword)),
            (self._long_word, (prose,)),
            (self._long_word, (prose, benign_keyword, secret_keyword)),
            (self._identifier, (prose, benign_keyword, secret_keyword)),
            (
                self._pick(self._class_name, self._constant),
                (prose, prose, secret_keyword),
            ),
            (self._placeholder, (secret_keyword, secret_keyword, secret_keyword, url)),
            (self._plain_word, (self._bare_after_secret_cue,)),
            (
                self._expression,
                (self._bare_after_secret_cue, self._as_password_setting),
            ),
            self._pick(
                (self._prompt, (self._as_quoted_password,)),
                (self._passphrase, (self._as_quoted_key,)),
            ),
        )
        generate_value, context_generators = self._random.choice(
            secrets if is_secret else false_positives
        )
        prefix, suffix = self._random.choice(context_generators)()
        before = f"{' '.join(self._words(0, 8))} {prefix}"
        after = f"{suffix} {' '.join(self._words(0, 8))}"
        [path] = self._random.choices(
            list(_PATHS), [weights[not is_secret] for weights in _PATHS.values()]
        )
        return (
            generate_value(),
            before[-CONTEXT_CHARS:],
            after[:CONTEXT_CHARS],
            path,
            is_secret,
        )

    def _service_key(self) -> str:
        if self._random.random() < 0.35:
            return self._pick("AKIA", "ASIA") + self._characters(
                string.ascii_uppercase + "234567", 16, 16
            )
        return self._pick(*KEY_PREFIXES) + self._characters(
            _ALPHANUMERIC + self._pick("", "-_", "-_."), 20, 120
        )

    def _hexadecimal(self) -> str:
        length = self._pick(32, 40, 64, self._random.randint(16, 32))
        return self._characters(self._pick(_HEX, _HEX, _HEX.upper()), length, length)

    def _base64(self) -> str:
        max_length = self._pick(44, 88, 600)
        return self._characters(
            _ALPHANUMERIC + self._pick("", "+/", "-_"), 24, max_length
        ) + self._pick("", "", "=")

    def _password(self) -> str:
        word_based = (
            self._words(1, 1)[0].title()
            + self._characters(string.digits, 2, 4)
            + self._pick("", "!", "#")
        )
        return self._pick(
            word_based,
            *(
                self._characters(_ALPHANUMERIC + symbols, 8, 24)
                for symbols in ("", "!#$%&*")
            ),
        )

    def _punctuated_password(self) -> str:
        return self._characters(_ALPHANUMERIC * 2 + "!#$%&*,;:?@^~+=()", 8, 28)

    def _short_password(self) -> str:
        charsets = (
            string.digits,
            string.ascii_uppercase,
            string.ascii_lowercase,
            _ALPHANUMERIC + "!#$",
            _ALPHANUMERIC,
        )
        chars = [
            self._characters(charset, 1, 1)
            for charset in charsets[: self._random.randint(3, 5)]
        ]
        return self._pick(
            "".join(self._random.sample(chars, len(chars))),
            self._characters(string.digits, 4, 8),
        )

    def _weak_password(self) -> str:
        return self._plain_word() + self._pick(
            "", self._characters(string.digits, 1, 3)
        )

    def _passphrase(self) -> str:
        return " ".join(self._plain_word() for _ in range(self._random.randint(2, 6)))

    def _plain_word(self) -> str:
        """Return a corpus word, or random syllables that simulate an out-of-vocabulary foreign word."""
        syllables = (
            self._characters(_CONSONANTS, 1, 2) + self._pick(*"aeiou")
            for _ in range(self._pick(2, 3))
        )
        return self._pick(self._words(1, 1)[0], "".join(syllables))

    def _class_name(self) -> str:
        return "".join(
            self._plain_word().title() for _ in range(self._random.randint(3, 6))
        ) + self._pick("", "", "V2")

    def _constant(self) -> str:
        def generate_part() -> str:
            return self._characters(string.ascii_uppercase, 2, 7) + self._pick(
                "", "", self._characters("123456", 1, 3)
            )

        return self._pick("_", "_", "-").join(
            generate_part() for _ in range(self._random.randint(4, 8))
        )

    def _expression(self) -> str:
        """Generate a code expression that looks up a secret instead of hardcoding it."""
        name = ".".join(
            self._pick(self._plain_word(), *CODE_WORDS[:9])
            for _ in range(self._random.randint(1, 3))
        )
        return name + self._pick("()", ".{}", '["{}"]', "({})").format(
            self._pick(*SECRET_KEYWORDS, *CODE_WORDS)
        )

    def _prompt(self) -> str:
        """Generate a UI string that contains a password keyword."""
        words = [
            self._pick(*PASSWORD_KEYWORDS),
            *(self._plain_word() for _ in range(self._random.randint(0, 4))),
        ]
        return " ".join(self._random.sample(words, len(words))).capitalize()

    def _serial_number(self) -> str:
        grouped_digits = "-".join(
            self._characters(string.digits, 4, 4) for _ in range(4)
        )
        random_uuid = str(uuid.UUID(int=self._random.getrandbits(128)))
        return self._pick(
            self._characters(string.digits, 16, 24), grouped_digits, random_uuid
        )

    def _long_word(self) -> str:
        """Generate a compound word with occasional typos."""
        word = ""
        while len(word) < 16:
            word += self._words(1, 1)[0] + self._pick(
                "", "", "", self._characters(string.ascii_lowercase, 1, 3)
            )
        return self._pick(word, word, word.title(), word.upper())

    def _identifier(self) -> str:
        parts = self._random.choices(
            self._pick(self._dictionary, CODE_WORDS), k=self._random.randint(3, 6)
        )
        joined = self._pick("_", "-", "/", ".").join(parts) + self._pick(
            "", "", f"-{self._random.randint(1, 99999)}"
        )
        return self._pick(
            joined, joined, joined.upper(), "".join(map(str.title, parts))
        )

    def _placeholder(self) -> str:
        name = "_".join(self._random.choices(CODE_WORDS, k=self._random.randint(1, 3)))
        masked = self._pick("x", "X", "*", "0") * self._random.randint(6, 40)
        wrapped = self._pick("<{}>", "[{}]", "${{{}}}", "your_{}_here", "{}").format(
            self._pick(name, name.upper())
        )
        return self._pick(masked, wrapped, wrapped, wrapped)

    def _in_prose(self) -> tuple[str, str]:
        return self._pick(("", ""), ("", "."), ("", ","), ('"', '"'))

    def _after_secret_cue(self) -> tuple[str, str]:
        return self._assigned_to(
            self._pick("", "", "api_", "access_", "db_") + self._pick(*SECRET_KEYWORDS)
        )

    def _after_harmless_cue(self) -> tuple[str, str]:
        return self._assigned_to(
            self._pick("", "", "request_", "file_") + self._pick(*BENIGN_KEYWORDS)
        )

    def _as_password(self) -> tuple[str, str]:
        return self._assigned_to(
            self._pick("", "", "db_") + self._pick(*PASSWORD_KEYWORDS)
        )

    def _as_quoted_password(self) -> tuple[str, str]:
        return self._assigned_to(self._pick(*PASSWORD_KEYWORDS), _QUOTED_ASSIGNMENTS)

    def _as_password_setting(self) -> tuple[str, str]:
        return self._assigned_to(self._pick(*PASSWORD_KEYWORDS), _BARE_ASSIGNMENTS[:1])

    def _as_quoted_key(self) -> tuple[str, str]:
        return self._assigned_to("key", _QUOTED_ASSIGNMENTS)

    def _bare_after_secret_cue(self) -> tuple[str, str]:
        keyword = self._pick(*SECRET_KEYWORDS)
        return self._assigned_to(
            keyword, _BARE_ASSIGNMENTS[keyword in PASSWORD_KEYWORDS :]
        )

    def _in_url_path(self) -> tuple[str, str]:
        return f"https://example.com/{self._words(1, 1)[0]}/", self._pick(
            "", "/", f"/{self._words(1, 1)[0]}"
        )

    def _in_url(self) -> tuple[str, str]:
        return f"https://{self._words(1, 1)[0]}:", "@db.example.com/"

    def _in_key_file(self) -> tuple[str, str]:
        return "-----BEGIN PRIVATE KEY-----\n", "-----END PRIVATE KEY-----"

    def _assigned_to(
        self, name: str, templates: tuple = _BARE_ASSIGNMENTS + _QUOTED_ASSIGNMENTS
    ) -> tuple[str, str]:
        prefix, suffix = self._pick(*templates)
        return prefix.format(self._pick(name, name, name.upper())), suffix

    def _words(self, min_count: int, max_count: int) -> list[str]:
        return self._random.choices(
            self._dictionary, k=self._random.randint(min_count, max_count)
        )

    def _characters(self, alphabet: str, min_length: int, max_length: int) -> str:
        return "".join(
            self._random.choices(
                alphabet, k=self._random.randint(min_length, max_length)
            )
        )

    def _pick(self, *options):
        return self._random.choice(options)
