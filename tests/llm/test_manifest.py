"""Tests for manifests against a pure-Python reference Merkle tree."""

from dataclasses import replace
from hashlib import sha256
from itertools import batched, groupby

import pytest
from pyspark.sql.functions import col, expr, isnull, length, lit, when

from pricegap.llm.manifest import FIELDS, MerkleLayout, Manifest, write_manifest
from pricegap.llm.queries import audit_corpus_copy
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import physical_plan, values


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def leaf_of(row) -> str:
    field_values = [None if row[name] is None else str(row[name]) for name in FIELDS]
    return digest(
        "".join(
            "-" if value is None else f"{len(value.encode())}:{value}"
            for value in field_values
        )
    )


def reference_merkle_tree(
    nodes: list[str], fan_out: int
) -> tuple[str, list[list[tuple]]]:
    """Return the Merkle root and each leaf's inclusion proof (its sibling hashes at every level)."""
    proofs, positions = [[] for _ in nodes], range(len(nodes))
    while len(nodes) > 1:
        sibling_groups = list(batched(nodes, fan_out))
        for proof, pos in zip(proofs, positions):
            siblings, offset = sibling_groups[pos // fan_out], pos % fan_out
            proof.append(("".join(siblings[:offset]), "".join(siblings[offset + 1 :])))
        nodes, positions = [digest("".join(siblings)) for siblings in sibling_groups], [
            pos // fan_out for pos in positions
        ]
    return nodes[0], proofs


def reference_manifest(rows, fan_out: int = 16) -> tuple[str, list[tuple]]:
    """Return the Merkle root and each row's leaf hash, subroot and inclusion proof."""

    def sort_key(row) -> tuple:
        return (
            row.source is not None,
            (row.source or "").encode(),
            row.doc_id is not None,
            row.doc_id,
            leaf_of(row),
        )

    leaves_per_source = [
        list(map(leaf_of, group))
        for _, group in groupby(sorted(rows, key=sort_key), lambda row: row.source)
    ]
    subtrees = [reference_merkle_tree(leaves, fan_out) for leaves in leaves_per_source]
    root, subroot_proofs = reference_merkle_tree(
        [subroot for subroot, _ in subtrees], fan_out
    )
    return root, sorted(
        (leaf, subroot, proof + subroot_proof)
        for leaves, (subroot, proofs), subroot_proof in zip(
            leaves_per_source, subtrees, subroot_proofs
        )
        for leaf, proof in zip(leaves, proofs)
    )


def make_corpus(source_sizes: dict) -> list[tuple]:
    sources = [source for source, size in source_sizes.items() for _ in range(size)]
    return [
        (i * 7919 % 10007 - 50, generate_text(i, 3), source)
        for i, source in enumerate(sources)
    ]


@pytest.mark.parametrize(
    "layout, sizes",
    [
        (MerkleLayout(), {"only": 1}),
        (
            MerkleLayout(),
            {
                None: 2,
                "": 1,
                "Z": 16,
                "a": 17,
                "￿": 256,
                "\U0001f45f": 257,
                "hot": 4100,
            },
        ),
        (MerkleLayout(fan_out=2), {f"host{i}": 1 + i % 20 for i in range(37)}),
        (MerkleLayout(fan_out=3, block_levels=1), {"only": 28}),
    ],
)
def test_roots_and_proofs_match_reference(layout, sizes):
    docs = documents(make_corpus(sizes))
    manifest = write_manifest(docs, layout=layout)
    actual = manifest.root, values(manifest.proofs(), "leaf", "subroot", "proof")
    assert actual == reference_manifest(docs.collect(), layout.fan_out)


def test_edge_case_rows_have_leaves_and_pass_verification():
    docs = with_conflicting_columns(
        documents(make_edge_case_rows() + [(5, "again", "web")] * 40)
    ).withColumn("n_chars", length("text"))
    docs = docs.withColumns(
        dict.fromkeys(("leaf", "tree", "index", "root", "id", "shown"), lit("extra"))
    )
    manifest = write_manifest(docs)
    assert (
        manifest.root,
        values(manifest.proofs(), "leaf", "subroot", "proof"),
    ) == reference_manifest(docs.collect())
    assert values(manifest.verify(docs), "verified") == [True] * docs.count()


def test_stored_manifest_detects_modified_unknown_and_missing_rows(spark, tmp_path):
    rows = [
        (doc_id, generate_text(doc_id, 5), "ab"[doc_id % 2]) for doc_id in range(40)
    ] + [(40, None, "a")]
    write_manifest(documents(rows), str(tmp_path / "manifest"), MerkleLayout(fan_out=4))
    manifest = Manifest.open(spark, str(tmp_path / "manifest"))
    # Synthetic corruption: changed text, changed source, a missing row, null replaced by "", and an unknown row.
    corrupted_df = documents(
        [
            (0, "forged", "a"),
            (1, rows[1][1], "a"),
            *rows[3:40],
            (40, "", "a"),
            (99, "new", "a"),
        ]
    )
    verification_df = manifest.verify(corrupted_df)
    assert values(
        verification_df.filter("NOT verified").select("doc_id", isnull("proof"))
    ) == [
        (0, False),
        (1, False),
        (40, False),
        (99, True),
    ]
    assert verification_df.filter("verified").count() == 37
    assert values(manifest.missing_from(corrupted_df), "doc_id") == [0, 1, 2, 40]
    assert "Python" not in physical_plan(verification_df)


def test_audit_matches_expected_values():
    leaf_1, leaf_2, leaf_3 = (
        digest(text) for text in ("1:11:a--2:é", "1:21:a---", "1:31:b--0:")
    )
    tampered_leaf = digest("1:21:a--1:x")
    subroot = digest(leaf_1 + leaf_2)
    docs = documents([(1, "é", "a"), (2, None, "a"), (3, "", "b")])
    root = digest(subroot + leaf_3)
    tampered_root = digest(digest(leaf_1 + tampered_leaf) + leaf_3)
    assert values(
        audit_corpus_copy(docs, documents([(2, "x", "a"), (3, "", "b")]))
    ) == [
        (2, leaf_2, subroot, root, digest(leaf_1 + leaf_3), tampered_root, False),
        (3, leaf_3, leaf_3, root, digest(subroot), root, True),
    ]


def test_empty_corpus_has_no_root_and_verifies_no_rows():
    manifest = write_manifest(documents([]))
    assert manifest.root is None and manifest.proofs().isEmpty() and manifest.is_whole()
    assert values(manifest.verify(documents([(1, "text")])), "verified") == [False]


def test_integrity_check_fails_for_deleted_added_or_modified_entries():
    manifest = write_manifest(
        documents(make_corpus({None: 1, "a": 20, "b": 3}) + [(5, "again", "b")] * 2)
    )
    entries = manifest.entries
    is_last_leaf = expr("tree = 1 AND index = 19")
    assert manifest.is_whole()
    # Synthetic corruption cases.
    corrupted_dfs = [
        entries.filter(~is_last_leaf),
        entries.filter("tree != 2"),
        entries.limit(0),
        entries.union(entries.filter(is_last_leaf).withColumn("index", lit(999))),
        entries.union(
            entries.filter(is_last_leaf).withColumns(
                {"index": lit(20), "leaf": lit("")}
            )
        ),
        entries.union(entries.filter("tree = 0").withColumn("tree", lit(None))),
        entries.withColumn(
            "leaf", when(is_last_leaf, digest("forged")).otherwise(col("leaf"))
        ),
    ]
    assert [replace(manifest, entries=df).is_whole() for df in corrupted_dfs] == [
        False
    ] * len(corrupted_dfs)


def test_open_validates_published_root(spark, tmp_path):
    manifest_dir = str(tmp_path / "manifest")
    root = write_manifest(documents(make_corpus({"a": 3})), manifest_dir).root
    assert Manifest.open(spark, manifest_dir, published=root).root == root
    with pytest.raises(ValueError, match="not the one"):
        Manifest.open(spark, manifest_dir, published=digest("another corpus"))
