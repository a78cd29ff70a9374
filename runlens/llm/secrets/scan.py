"""Scan documents for secrets. Matching, scoring and redaction run in a single pass, so no text is shuffled."""

from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runlens.functions.columns import ColumnOrName
from runlens.llm.frames import with_struct_fields
from runlens.llm.secrets.candidates import FeatureExtractor, Finding, find_candidates
from runlens.llm.secrets.forest import SecretModel
from runlens.llm.text import coalesce_text

REDACTION = "[REDACTED]"

_SPAN_TYPE = pa.struct(
    {"start": pa.int64(), "length": pa.int64(), "score": pa.float64()}
)
_SCAN_RESULT_TYPE = pa.struct(
    {
        "n_candidates": pa.int64(),
        "secrets": pa.list_(_SPAN_TYPE),
        "redacted_text": pa.string(),
    }
)
_CANDIDATE_BATCH_SIZE = 4096


def scan_documents(
    docs: DataFrame,
    model: SecretModel,
    threshold: float = 0.5,
    text: ColumnOrName = "text",
    path: ColumnOrName = "source",
) -> DataFrame:
    """Add ``n_candidates``, ``secrets`` and ``redacted_text``, replacing input columns with the same names.

    ``secrets`` lists the zero-based ``start``, ``length`` (both in code points) and ``score`` of each candidate that
    scores at or above the threshold; the values themselves never appear in the added columns. Text without secrets is
    returned unchanged, and null text stays null and has no candidates. A null path is treated as empty. Rows are
    scanned independently and never truncated; duplicate rows and null ids are preserved. Empty input returns no rows.
    """

    @F.arrow_udf(
        "n_candidates long, secrets array<struct<start:long,length:long,score:double>>, redacted_text string"
    )
    def scan(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        extractor = FeatureExtractor(model.dictionary)
        for texts, paths in batches:
            rows = zip(texts, paths.to_pylist(), strict=True)
            yield pa.array(
                [
                    _scan(doc_text.as_py(), doc_path, extractor, model, threshold)
                    for doc_text, doc_path in rows
                ],
                _SCAN_RESULT_TYPE,
            )

    # The UDF only returns text that it redacted, so fall back to the original for the other rows.
    result = scan(coalesce_text(text), coalesce_text(path))
    return with_struct_fields(
        docs,
        result.withField("redacted_text", F.coalesce(result["redacted_text"], text)),
    )


def extract_unlabelled_findings(
    docs: DataFrame, text: ColumnOrName = "text", path: ColumnOrName = "source"
) -> DataFrame:
    """Return every candidate as ``doc_id, value, before, after, path``. Add an ``is_secret`` label to train on them."""

    @F.arrow_udf("array<struct<value:string,before:string,after:string,path:string>>")
    def extract_candidates(texts: pa.Array, paths: pa.Array) -> pa.Array:
        rows = zip(texts, paths.to_pylist(), strict=True)
        findings = [
            [
                finding._asdict()
                for _, finding in find_candidates(doc_text.as_py(), doc_path)
            ]
            for doc_text, doc_path in rows
        ]
        return pa.array(
            findings, pa.list_(pa.struct(dict.fromkeys(Finding._fields, pa.string())))
        )

    return docs.select(
        "doc_id", F.inline(extract_candidates(coalesce_text(text), coalesce_text(path)))
    )


def _scan(
    text: str,
    path: str,
    extractor: FeatureExtractor,
    model: SecretModel,
    threshold: float,
) -> dict:
    candidates = find_candidates(text, path)
    n_candidates = 0
    secrets = []
    while batch := list(islice(candidates, _CANDIDATE_BATCH_SIZE)):
        n_candidates += len(batch)
        scores = model.probabilities([extractor.of(finding) for _, finding in batch])
        secrets += [
            {"start": start, "length": len(finding.value), "score": score}
            for (start, finding), score in zip(batch, scores.tolist(), strict=True)
            if score >= threshold
        ]
    redacted = _redact(text, secrets) if secrets else None
    return {"n_candidates": n_candidates, "secrets": secrets, "redacted_text": redacted}


def _redact(text: str, secrets: list[dict]) -> str:
    starts = [0, *(secret["start"] + secret["length"] for secret in secrets)]
    ends = [*(secret["start"] for secret in secrets), len(text)]
    return REDACTION.join(
        text[start:end] for start, end in zip(starts, ends, strict=True)
    )
