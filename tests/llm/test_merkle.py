"""Tests for Merkle manifests and inclusion proofs against a pure-Python reference tree."""

from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from modelyard.llm import jobs
from modelyard.llm.merkle import Manifest, compute_root_from_proof, leaf_hash
from tests.llm.support import root_from_proof, leaf_of, merkle_proofs, sha256, create_df
from tests.support import limits

SCHEMA = "doc_id long, lang string, text string"
FIELDS = ["doc_id", "lang", "text"]

# A large shard, shards of one to three leaves, and names whose byte order is not alphabetical.
LANGS = ["en"] * 150 + [None] * 3 + ["é", "é", "Z", "", "\U0001f600", "Ａ"]
ROWS = [(7 * n % 1009 - 20, lang, f"text {n} ü") for n, lang in enumerate(LANGS)]


def build(spark, store, rows, **options):
    return Manifest.build(
        create_df(spark, rows, SCHEMA), store, "doc_id", "lang", FIELDS, **options
    )


def expected(rows, arity=2):
    return merkle_proofs(((row[1], row[0], leaf_of(row)) for row in rows), arity)


def summary(row):
    return (
        row.doc_id,
        row.leaf,
        row.subroot,
        row.root,
        [tuple(step) for step in row.proof],
    )


def test_leaf_hash_distinguishes_nulls_empty_strings_and_field_boundaries(spark):
    hashes_df = create_df(spark, [(-5, None, ""), (1, "é", "-")], SCHEMA).select(
        leaf_hash(FIELDS)
    )
    assert [row[0] for row in hashes_df.collect()] == [
        sha256("2:-5-0:"),
        sha256("1:12:é1:-"),
    ]


@pytest.mark.parametrize(("arity", "levels_per_step"), [(2, 8), (2, 1), (3, 2)])
def test_proofs_match_reference_tree(spark, store, arity, levels_per_step):
    manifest = build(spark, store, ROWS, arity=arity)
    proofs_df = manifest.prove(create_df(spark, ROWS, SCHEMA), levels_per_step)
    rows = proofs_df.withColumn(
        "again", compute_root_from_proof(F.col("leaf"), F.col("proof"))
    ).collect()
    assert sorted(map(summary, rows)) == sorted(expected(ROWS, arity))
    assert all(
        row.verified and row.folded_root == row.again == manifest.root for row in rows
    )


def test_reloaded_manifest_rejects_edited_moved_and_unknown_rows(spark, store):
    edited = (ROWS[0][0], "en", "edited")
    moved = (ROWS[1][0], "fr", ROWS[1][2])
    docs = create_df(spark, [edited, moved, ROWS[2], (5000, "en", "new")], SCHEMA)
    # Recursion must not be cut short by the session's recursive CTE row limit.
    spark.conf.set("spark.sql.cteRecursionRowLimit", 2)
    try:
        with limits(spark, group_rows=20, broadcast_bytes=0):
            build(spark, store, ROWS)
            proofs_by_id = {
                row.doc_id: row for row in Manifest.load(store).prove(docs).collect()
            }
    finally:
        spark.conf.unset("spark.sql.cteRecursionRowLimit")
    assert [doc_id for doc_id, row in proofs_by_id.items() if row.verified] == [
        ROWS[2][0]
    ]
    for row in (edited, moved):
        assert summary(proofs_by_id[row[0]]) in expected(ROWS)
        assert proofs_by_id[row[0]].folded_root == root_from_proof(
            leaf_of(row), proofs_by_id[row[0]].proof
        )
    assert (
        proofs_by_id[5000].leaf is None
        and proofs_by_id[5000].proof is None
        and proofs_by_id[5000].verified is False
    )


def test_handles_nulls_ties_duplicates_long_texts_and_column_collisions(spark, store):
    rows = [
        (None, None, None),
        (None, "en", ""),
        (1, "en", "a"),
        (1, "en", "b"),
        (1, "en", "a"),
    ]
    rows.append((2, "en", "long " * 1_000_000))
    docs = create_df(spark, rows, SCHEMA).withColumns(
        dict.fromkeys(["leaf", "key", "own"], F.lit(1))
    )
    result = Manifest.build(docs, store, "doc_id", "lang", FIELDS).prove(docs).collect()
    first_proof_by_leaf = {proof[1]: proof for proof in reversed(expected(rows))}
    assert sorted(row.leaf for row in result) == sorted(map(leaf_of, rows))
    assert all(
        row.verified and summary(row) == first_proof_by_leaf[row.leaf] for row in result
    )


def test_single_leaf_is_root_and_empty_table_has_no_root(spark, store):
    single_leaf_manifest = build(spark, store, ROWS[:1])
    [row] = single_leaf_manifest.prove(create_df(spark, ROWS[:1], SCHEMA)).collect()
    assert row.leaf == row.subroot == row.root == leaf_of(ROWS[0])
    assert row.proof == [] and row.verified and single_leaf_manifest.audit().isEmpty()
    empty_manifest = build(spark, store, [])
    assert (
        empty_manifest.root is None
        and empty_manifest.prove(create_df(spark, [], SCHEMA)).collect() == []
    )
    assert not empty_manifest.prove(create_df(spark, ROWS[:1], SCHEMA)).first().verified
    assert (
        empty_manifest.audit().isEmpty()
        and empty_manifest.changes(create_df(spark, [], SCHEMA)).isEmpty()
    )


def test_changes_reports_row_diffs_and_audit_detects_tampering(spark, store):
    rows = [
        (None, None, None),
        (1, "en", "a"),
        (1, "en", "a"),
        *((n, "en", "") for n in (2, 3, 4)),
    ]
    manifest = build(spark, store, rows, arity=3)
    modified_df = create_df(
        spark, [rows[1], (2, "en", None), rows[4], *rows[4:], (9, "fr", "")], SCHEMA
    )
    assert {
        *manifest.changes(modified_df.withColumn("surplus", F.lit(5))).collect()
    } == {
        (None, "removed", 1, 0),
        (1, "removed", 1, 0),
        (2, "changed", 1, 1),
        (3, "added", 0, 1),
        (9, "added", 0, 1),
    }

    def get_audit_errors(**overrides):
        return {row[1:] for row in replace(manifest, **overrides).audit().collect()}

    leaves, nodes = manifest.leaves, manifest.nodes
    remaining_leaves = leaves.filter("number <> 5")
    is_target_node = F.col("first_leaf") == 5
    tampered_leaf = F.when(F.col("number") == 5, sha256("forged")).otherwise(
        F.col("leaf")
    )
    assert get_audit_errors() == set()
    assert get_audit_errors(root=sha256("forged")) == {(0, "wrong hash")}
    assert get_audit_errors(leaves=leaves.withColumn("leaf", tampered_leaf)) == {
        (5, "wrong hash")
    }
    assert get_audit_errors(leaves=remaining_leaves) == {
        (5, "missing or repeated child")
    }
    assert get_audit_errors(
        leaves=remaining_leaves, nodes=nodes.filter(~is_target_node)
    ) == {(4, "missing or repeated child")}
    assert (5, "missing node") in get_audit_errors(nodes=nodes.filter(~is_target_node))
    assert (5, "repeated node") in get_audit_errors(
        nodes=nodes.union(nodes.filter(is_target_node))
    )


def test_jobs_verify_unchanged_corpus(spark, tiny_dir, store):
    subroots = jobs.build_manifest(spark, tiny_dir, store.root).collect()
    proofs = jobs.verify_documents(spark, tiny_dir, manifest_dir=store.root).collect()
    assert len(proofs) == spark.read.parquet(f"{tiny_dir}/documents.parquet").count()
    assert all(row.verified for row in proofs)
    assert {(r.subroot, r.root) for r in proofs} == {
        (r.subroot, r.root) for r in subroots
    }
    assert jobs.list_changed_documents(
        spark, tiny_dir, manifest_dir=store.root
    ).isEmpty()
    with pytest.raises(ValueError, match="audit"):
        jobs.list_changed_documents(
            spark, tiny_dir, manifest_dir=store.root, root=sha256("other")
        )
