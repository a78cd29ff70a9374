"""Count byte-pair encoding (BPE) tokens without generating token IDs.

Text starts as one symbol per character or byte, and each merge reduces the symbol count by one. The token count is
therefore the number of initial symbols minus the number of merges, which requires only the vocabulary's merge ranks.
"""

import base64
import heapq
import json
import os
import re
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
import regex
import sentencepiece
import tokenizers
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runlens.functions.columns import ColumnOrName
from runlens.llm.text import coalesce_text

# Pre-tokenisation pattern commonly used by byte-level BPE vocabularies.
BYTE_WORD_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# In a SentencePiece model, a word starts at the first of any consecutive spaces.
_FIRST_SPACE_PATTERN = re.compile("▁(?<!▁▁)")
# Code point offset applied to a word's last byte when the vocabulary uses an end-of-word suffix.
_WORD_END_SHIFT = 0x1000

# Per-task token count cache limits: maximum entries and maximum word length in characters.
_REMEMBERED_WORDS = 1_300_000
_REMEMBERED_LENGTH = 64


@dataclass(frozen=True)
class Vocabulary:
    """A vocabulary file's content and extension, plus the pre-tokenisation pattern used for rank files."""

    content: bytes
    suffix: str
    word_pattern: str = BYTE_WORD_PATTERN

    @classmethod
    def load(
        cls, name: str, folder: str | None = None, word_pattern: str = BYTE_WORD_PATTERN
    ) -> "Vocabulary":
        """Read a SentencePiece ``.model``, a byte-level ``.json`` or a ``.tiktoken`` rank file.

        ``folder`` defaults to ``$TOKENIZER_DIR``.
        """
        path = Path(folder or os.environ["TOKENIZER_DIR"], name)
        if path.suffix not in (".model", ".json", ".tiktoken"):
            raise ValueError(f"unsupported kind of vocabulary: {name}")
        return cls(path.read_bytes(), path.suffix, word_pattern)

    def counter(self) -> Callable[[str], int]:
        """Return a function that counts the tokens in a string.

        Special tokens count as one token with a ``.json`` vocabulary and are treated as ordinary text otherwise.
        """
        if self.suffix == ".tiktoken":
            return _build_tiktoken_counter(self.content, self.word_pattern)
        return (
            _build_sentencepiece_counter(self.content)
            if self.suffix == ".model"
            else _build_huggingface_counter(self.content)
        )


def count_tokens(
    docs_df: DataFrame, vocabulary: Vocabulary, text: ColumnOrName = "text"
) -> DataFrame:
    """Add or replace ``n_tokens``, the token count of the full text excluding BOS and EOS tokens.

    Null and empty texts have 0 tokens. Rows are counted independently, so duplicates and null IDs are preserved. Each
    word costs O(n log n) in its length, so long texts without spaces are safe. Empty input returns an empty DataFrame.
    """
    vocabulary.counter()  # Reject an unsupported vocabulary on the driver rather than in every task.

    @F.arrow_udf("long")
    def count_tokens_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        token_counter = vocabulary.counter()
        for texts in batches:
            yield pa.array(
                [token_counter(value.as_py()) for value in texts], pa.int64()
            )

    return docs_df.withColumn("n_tokens", count_tokens_udf(coalesce_text(text)))


def count_merges(
    word: str | bytes, ranks: Mapping, pair_ranks: Mapping | None = None
) -> int:
    """Count the BPE merges in a word, merging the lowest-ranked adjacent pair first (leftmost on ties).

    ``ranks`` is 1-based and keyed by the merged token. If the split point also matters, ``pair_ranks`` lists the
    allowed pairs and ``ranks`` holds the lowest rank of each merged token.

    Symbols are slices of the word, stored in a doubly linked list indexed by start position. The heap uses lazy
    deletion: an entry whose symbols have changed since it was pushed is skipped when popped.
    """
    size, get_rank = len(word), ranks.get
    next_start = list(range(1, size + 1))
    prev_start = list(range(-1, size))
    heap = [
        (rank, start, start + 2)
        for start in range(size - 1)
        if (rank := get_rank(word[start : start + 2]))
    ]
    heapq.heapify(heap)
    num_merges = 0
    while heap:
        rank, start, end = heapq.heappop(heap)
        middle = next_start[start]
        if middle == size or next_start[middle] != end:
            continue
        if (
            pair_ranks
            and (pair_rank := pair_ranks.get((word[start:middle], word[middle:end])))
            != rank
        ):
            if pair_rank:
                heapq.heappush(heap, (pair_rank, start, end))
            continue
        num_merges += 1
        next_start[start], next_start[middle], prev_start[end] = end, size, start
        if start and (rank := get_rank(word[prev_start[start] : end])):
            heapq.heappush(heap, (rank, prev_start[start], end))
        if end < size and (rank := get_rank(word[start : next_start[end]])):
            heapq.heappush(heap, (rank, start, next_start[end]))
    return num_merges


class _TokenCountCache(dict):
    """Cache of token counts by word. It is cleared when full, and frequent words quickly repopulate it."""

    def __init__(self, count_word: Callable[[str], int]):
        super().__init__()
        self._count_word = count_word

    def __missing__(self, word: str) -> int:
        count = self._count_word(word)
        if len(self) >= _REMEMBERED_WORDS:
            self.clear()
        if len(word) <= _REMEMBERED_LENGTH:
            self[word] = count
        return count


def _build_sentencepiece_counter(model: bytes) -> Callable[[str], int]:
    """Build a token counter, using SentencePiece only to load the model and normalise text (spaces become ▁)."""
    processor = sentencepiece.SentencePieceProcessor(model_proto=model)
    ids = range(processor.get_piece_size())
    reserved_checks = (
        processor.is_control,
        processor.is_unknown,
        processor.is_byte,
        processor.is_unused,
    )
    scores = {
        processor.id_to_piece(i): processor.get_score(i)
        for i in ids
        if not any(check(i) for check in reserved_checks)
    }
    rank_by_score = {
        score: rank
        for rank, score in enumerate(sorted(set(scores.values()), reverse=True), 1)
    }
    ranks = {piece: rank_by_score[score] for piece, score in scores.items()}
    alphabet = {piece for piece in ranks if len(piece) == 1}
    if not any(map(processor.is_byte, ids)) or not all(
        score.is_integer() for score in rank_by_score
    ):
        raise ValueError("only BPE models with byte fallback are supported")
    if any(
        re.search("[^▁]▁", piece) or not alphabet.issuperset(piece) for piece in ranks
    ):
        raise ValueError(
            "pieces must lie within one word and consist of the model's own characters"
        )
    mergeable_pairs = {pair for piece in ranks for pair in pairwise(piece)}

    def split_segments(word: str) -> list[str]:
        """Split between characters that are never adjacent in a piece and so cannot merge, e.g. ``end`` and ``.``."""
        boundaries = [
            i for i, pair in enumerate(pairwise(word), 1) if pair not in mergeable_pairs
        ]
        return [word[start:end] for start, end in pairwise([0, *boundaries, len(word)])]

    def count_segment(segment: str) -> int:
        # An out-of-vocabulary character forms its own segment and falls back to one token per byte.
        return (
            len(segment) - count_merges(segment, ranks)
            if segment[:1] in alphabet
            else len(segment.encode())
        )

    def count_word(unprefixed_word: str) -> int:
        word = f"▁{unprefixed_word}"
        if mergeable_pairs.issuperset(pairwise(word)):
            return count_segment(word)
        first, *rest = split_segments(word)
        return word_cache[first[1:]] + sum(map(segment_cache.__getitem__, rest))

    def count_text(text: str) -> int:
        normalised = processor.normalize(text)
        prefix, *words = (
            _FIRST_SPACE_PATTERN.split(normalised)
            if "▁▁" in normalised
            else normalised.split("▁")
        )
        return sum(map(count_segment, split_segments(prefix))) + sum(
            map(word_cache.__getitem__, words)
        )

    word_cache = _TokenCountCache(count_word)
    segment_cache = _TokenCountCache(count_segment)
    return count_text


def _build_huggingface_counter(tokenizer_json: bytes) -> Callable[[str], int]:
    """Build a token counter, using ``tokenizers`` only to normalise and pre-tokenise text (one character per byte)."""
    config = json.loads(tokenizer_json)
    _require_byte_level_bpe(config)
    model = config["model"]
    tokenizer = tokenizers.Tokenizer.from_buffer(tokenizer_json)
    word_suffix = model.get("end_of_word_suffix") or ""
    whole_word_tokens = model["vocab"] if model.get("ignore_merges") else ()
    special_tokens = sorted(
        (token["content"] for token in config["added_tokens"]), key=len, reverse=True
    )
    special_pattern = re.compile("|".join(map(re.escape, special_tokens)) or "(?!)")
    normalise = tokenizer.normalizer.normalize_str if config["normalizer"] else str
    pre_tokenise = tokenizer.pre_tokenizer.pre_tokenize_str

    def encode_word_end(piece: str) -> str:
        stem = piece.removesuffix(word_suffix)
        return (
            piece if stem == piece else stem[:-1] + chr(ord(stem[-1]) + _WORD_END_SHIFT)
        )

    merges = (
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    )
    pair_ranks = {
        (left, encode_word_end(right)): rank
        for rank, (left, right) in enumerate(merges, 1)
    }
    ranks = {
        "".join(pair): pair_ranks[pair]
        for pair in sorted(pair_ranks, key=pair_ranks.get, reverse=True)
    }

    def count_word(word: str) -> int:
        return (
            1
            if word in whole_word_tokens
            else len(word)
            - count_merges(encode_word_end(word + word_suffix), ranks, pair_ranks)
        )

    def count_text(text: str) -> int:
        parts = special_pattern.split(text)
        return (
            len(parts)
            - 1
            + sum(
                word_cache[word]
                for part in parts
                if part
                for word, _ in pre_tokenise(normalise(part))
            )
        )

    word_cache = _TokenCountCache(count_word)
    return count_text


def _require_byte_level_bpe(config: dict) -> None:
    model = config["model"]
    suffixes = ("", model.get("end_of_word_suffix") or "")
    byte_tokens = {
        byte + suffix
        for byte in tokenizers.pre_tokenizers.ByteLevel.alphabet()
        for suffix in suffixes
    }
    is_byte_level = '"ByteLevel"' in json.dumps(config["pre_tokenizer"])
    if (
        "merges" not in model
        or not is_byte_level
        or not byte_tokens.issubset(model["vocab"])
    ):
        raise ValueError("only byte-level BPE with a token for every byte is supported")
    if model.get("dropout") or model.get("continuing_subword_prefix"):
        raise ValueError(
            "dropout and prefixes for the later pieces of a word are not supported"
        )
    unsupported_options = [
        "single_word",
        "lstrip",
        "rstrip",
        *(["normalized"] if config["normalizer"] else []),
    ]
    if any(
        token[option]
        for token in config["added_tokens"]
        for option in unsupported_options
    ):
        raise ValueError("special tokens must match exactly as they are written")


def _build_tiktoken_counter(
    rank_file: bytes, word_pattern: str
) -> Callable[[str], int]:
    lines = map(bytes.split, rank_file.splitlines())
    ranks = {
        base64.b64decode(piece): int(rank) + 1 for piece, rank in filter(None, lines)
    }

    def count_word(word: str) -> int:
        encoded = word.encode()
        return 1 if encoded in ranks else len(encoded) - count_merges(encoded, ranks)

    pre_tokenise = regex.compile(word_pattern).findall
    word_cache = _TokenCountCache(count_word)
    return lambda text: sum(map(word_cache.__getitem__, pre_tokenise(text)))
