"""Tests comparing Merkle manifests with reference trees. All rows, including tampered ones, are synthetic."""

import hashlib
import random
from itertools import batched, groupby

import pytest
from pyspark.sql import functions as F

from runlens.llm import merkle, queries
from runlens.llm.merkle import TreeLayout, Manifest, build_manifest
from tests.helpers import make_df, sort_nulls_first, records, rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_runs_in_the_jvm,
    random_text,
    read_sample_rows,
)

pytestmark = pytest.mark.usefixtures("for_few_rows")

DOCUMENTS_SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"


def sha256(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def compute_leaf_hash(row: tuple) -> str:
    return sha256(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in row
        )
    )


def compute_expected_tree(
    leaves: list[str], fan_out: int
) -> tuple[str, list[list[tuple[str, str]]]]:
    """Return the root hash and each leaf's proof: the left and right sibling hashes at every level."""
    nodes = [(leaf, [leaf_index]) for leaf_index, leaf in enumerate(leaves)]
    leaf_proofs = [[] for _ in leaves]
    while len(nodes) > 1:
        sibling_groups = batched(nodes, fan_out)
        nodes = []
        for siblings in sibling_groups:
            digests = [digest for digest, _ in siblings]
            for i, (_, leaf_indices) in enumerate(siblings):
                for leaf_index in leaf_indices:
                    leaf_proofs[leaf_index].append(
                        ("".join(digests[:i]), "".join(digests[i + 1 :]))
                    )
            nodes.append(
                (
                    sha256(*digests),
                    [
                        leaf_index
                        for _, leaf_indices in siblings
                        for leaf_index in leaf_indices
                    ],
                )
            )
    return nodes[0][0], leaf_proofs


def compute_expected_proofs(docs: list[tuple], fan_out: int = 2) -> list[tuple]:
    """Return ``(doc_id, leaf, subroot, root, proof)`` for every row."""
    sorted_leaves = sort_nulls_first(
        (row[2], row[0], compute_leaf_hash(row)) for row in docs
    )
    groups = [
        list(members) for _, members in groupby(sorted_leaves, lambda leaf: leaf[0])
    ]
    subtrees = [
        compute_expected_tree([leaf for *_, leaf in members], fan_out)
        for members in groups
    ]
    root, subroot_proofs = compute_expected_tree(
        [subroot for subroot, _ in subtrees], fan_out
    )
    return sort_nulls_first(
        (doc_id, leaf, subroot, root, proof + subroot_proof)
        for members, (subroot, leaf_proofs), subroot_proof in zip(
            groups, subtrees, subroot_proofs, strict=True
        )
        for (_, doc_id, leaf), proof in zip(members, leaf_proofs, strict=True)
    )


def proofs(df) -> list[tuple]:
    proof_rows = records(df.select("doc_id", "leaf", "subroot", "root", "proof"))
    return sort_nulls_first(
        tuple(
            (row | {"proof": [tuple(step.values()) for step in row["proof"]]}).values()
        )
        for row in proof_rows
    )


@pytest.mark.parametrize("fan_out", [2, 3])
def test_edge_cases_match_brute_force_across_subtree_heights(
    spark, tmp_path, monkeypatch, fan_out
):
    monkeypatch.setattr(merkle, "_SMALL_LEVEL", 100)
    rng = random.Random(fan_out)
    group_sizes = {None: 3, "": 1, "en": 257, "Z": 2, "\uffff": 4, "😀": 9, "é": 1}
    docs = [
        (
            rng.choice([None, *range(-20, 300)]),
            rng.choice([None, "-"]),
            lang,
            -1,
            rng.choice(EDGE_CASE_TEXTS),
        )
        for lang, size in group_sizes.items()
        for _ in range(size)
    ]
    docs += [(7, "web", "copies", None, "same")] * 8 + [
        (2**63 - 1, "web", "long", 0, random_text(1, 200_000))
    ]
    manifest = build_manifest(
        make_df(spark, DOCUMENTS_SCHEMA, docs).repartition(3),
        tmp_path / "new",
        TreeLayout(fan_out=fan_out),
    )
    expected = compute_expected_proofs(docs, fan_out)
    assert (manifest.root, manifest.n_leaves, manifest.n_groups) == (
        expected[0][3],
        len(docs),
        9,
    )
    assert proofs(manifest.prove(make_df(spark, DOCUMENTS_SCHEMA, docs))) == expected


@pytest.fixture(scope="module")
def small(spark, tmp_path_factory):
    docs = [(i, "web", "ab"[i % 2], 1, "x") for i in range(9)] + [
        (8, "web", "b", 1, "namesake")
    ]
    conflicting_columns = (
        f"'mine' AS {name}" for name in ("rank", "digest", "id", "leaf", "`group`")
    )
    location = tmp_path_factory.mktemp("manifest") / "new"
    build_manifest(
        make_df(spark, DOCUMENTS_SCHEMA, docs).selectExpr("*", *conflicting_columns),
        location,
    )
    return docs, Manifest.load(spark, str(location))


def test_builds_proofs_only_for_requested_ids(spark, small, saved_stages):
    docs, manifest = small
    proofs_df = manifest.prove(
        make_df(spark, "doc_id long", [(3,), (3,), (99,), (None,)])
    )
    assert proofs(proofs_df) == [
        row for row in compute_expected_proofs(docs) if row[0] == 3
    ]
    for df in (proofs_df, *saved_stages.inputs):
        assert_runs_in_the_jvm(df)


def test_tampered_rows_fail_verification(spark, small):
    docs, manifest = small
    tampered_docs = [
        (0, "we", "ba", 1, "x"),
        (1, "web", "b", 2, "x"),
        (2, "web", "a", 1, None),
        (99, "web", "a", 1, "x"),
    ]
    results = records(
        manifest.verify(
            make_df(
                spark, DOCUMENTS_SCHEMA, [*tampered_docs, docs[3], docs[3], *docs[8:]]
            )
        ).orderBy("doc_id")
    )
    assert [row["doc_id"] for row in results if row["verified"]] == [3, 3, 8, 8]
    assert [(row["doc_id"], row["leaf"]) for row in results if not row["verified"]] == [
        *((i, compute_leaf_hash(docs[i])) for i in range(3)),
        (99, None),
    ]
    digest = compute_leaf_hash(tampered_docs[0])
    for step in results[0]["proof"]:
        digest = sha256(step["left"], digest, step["right"])
    assert results[0]["folded_root"] == digest != manifest.root


def test_nodes_are_keyed_by_digest_of_their_children(spark, small):
    nodes = rows(spark.read.parquet(f"{small[1].location}/nodes"), "digest", "children")
    assert [digest.hex() for digest, _ in nodes] == [
        sha256(children.hex()) for _, children in nodes
    ]
    assert len(nodes) == 2 * (3 + 2 + 1) + 1


def test_single_leaf_is_root_and_empty_input_has_no_root(spark, tmp_path):
    row = (None,) * 5
    docs_df = make_df(spark, DOCUMENTS_SCHEMA, [row])
    assert rows(queries.verify_copy(docs_df, docs_df)) == [
        (None, *[compute_leaf_hash(row)] * 3, sha256(), compute_leaf_hash(row), True)
    ]
    empty_manifest = build_manifest(docs_df.limit(0), tmp_path / "new")
    assert empty_manifest.root is None and rows(
        empty_manifest.verify(docs_df), "root", "verified"
    ) == [(None, False)]
    with pytest.raises(FileExistsError):
        build_manifest(docs_df, tmp_path / "new")


def test_detects_tampering_in_sample_corpus_copy(spark, data_root):
    docs = [
        tuple(map(doc.get, TreeLayout().columns))
        for doc in read_sample_rows(data_root, "documents", "sf0.001")
    ]
    original_df = make_df(spark, DOCUMENTS_SCHEMA, docs)
    audit_df = queries.verify_copy(
        original_df,
        original_df.withColumn("text", F.expr("if(doc_id % 5 = 0, '', text)")),
    )
    assert rows(audit_df.drop("folded_root")) == [
        (*row, sha256(*map("".join, proof)), row[0] % 5 != 0)
        for *row, proof in compute_expected_proofs(docs)
    ]
