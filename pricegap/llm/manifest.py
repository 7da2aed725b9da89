"""Merkle manifest of a corpus: one root digest that covers every document, with a short inclusion proof for each.

Digests are SHA-256 in lowercase hex, and a parent is the digest of its children's concatenated hex strings. Each source
has a tree over its documents, ordered by ``doc_id``. The roots of these trees, the *subroots*, are the leaves of a
top-level tree ordered by source. On each level with more than one node, every ``fan_out`` consecutive nodes share a
parent. A trailing partial group also gets a parent, even if it has only one node.

Trees are split into aligned *blocks* a few levels high, and a block stores each of its levels as one hex string. A
parent is then the digest of a fixed-width substring, and a node's siblings are the substrings on either side of it.
Block roots are the nodes of the next tier of blocks, so no task needs more than one block of a source at a time, and
everything runs in Spark SQL.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    element_at,
    every,
    expr,
    floor,
    inline,
    length,
    lit,
    octet_length,
    sequence,
    sha2,
    sort_array,
    struct,
    substring,
    transform,
    when,
)

from pricegap.functions.records import make_struct
from pricegap.llm.frames import repeat_rows, materialize_and_cleanup
from pricegap.operators.ordering import running_total, with_position
from pricegap.operators.skew import skew_join
from pricegap.session import new_scratch_dir

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

_DIGEST_HEX_LENGTH = 64


@dataclass(frozen=True)
class MerkleLayout:
    """The fields hashed into each leaf and the tree's fan-out. ``block_levels`` does not affect any digest."""

    fields: Sequence[str] = FIELDS
    fan_out: int = 16
    block_levels: int = 2

    def __post_init__(self):
        if self.fan_out < 2 or self.block_levels < 1:
            raise ValueError(
                "a tree needs a fan-out of 2 or more, and a block at least one level"
            )

    @property
    def block_nodes(self) -> int:
        return self.fan_out**self.block_levels

    def leaf(self) -> Column:
        """Return a row's digest. Each field is encoded as ``-`` if null, otherwise as ``<UTF-8 length>:<text>``."""
        texts = [col(name).cast("string") for name in self.fields]
        encoded = (
            coalesce(concat(octet_length(text), lit(":"), text), lit("-"))
            for text in texts
        )
        return _sha256(concat(*encoded))


@dataclass(frozen=True)
class Manifest:
    """A manifest stored in a folder. ``root`` is the digest to publish, or ``None`` for an empty corpus.

    ``entries`` has each document's ``doc_id``, ``leaf``, ``tree`` and ``index`` within that tree. ``blocks`` has the
    lowest tier of blocks, each with its ``subroot`` and, in ``above``, the proof steps from the block to the root.
    """

    root: str | None
    layout: MerkleLayout
    entries: DataFrame
    blocks: DataFrame

    @classmethod
    def open(
        cls, spark: SparkSession, folder: str, published: str | None = None
    ) -> "Manifest":
        """Load a manifest from ``folder``, optionally validating it against the ``published`` root.

        Anyone who can tamper with a copy of the corpus can often tamper with its manifest too. If ``published`` is
        given, the manifest is therefore rejected unless it has that root and passes :meth:`is_whole`.
        """
        head_df, entries_df, blocks_df = (
            spark.read.parquet(f"{folder}/{name}")
            for name in ("head", "entries", "blocks")
        )
        root, *layout_args = head_df.first()
        manifest = cls(root, MerkleLayout(*layout_args), entries_df, blocks_df)
        if published is not None and not (root == published and manifest.is_whole()):
            raise ValueError(
                f"the manifest in {folder} is not the one with the root {published}"
            )
        return manifest

    def is_whole(self) -> bool:
        """Check that the entries are exactly the leaves under the root by rebuilding the trees from them.

        An inclusion proof shows that a document belongs to the corpus, but cannot detect one deleted from both the
        copy and the entries. No text is read. A manifest without a root passes only if it has no entries.
        """
        nodes_df = self.entries.select("tree", "index", "leaf")
        well_formed = every(
            octet_length("leaf").eqNullSafe(_DIGEST_HEX_LENGTH)
        ) & _has_valid_index_range("index")
        trees_df = materialize_and_cleanup(
            nodes_df.groupBy("tree").agg(
                count("*").alias("size"), well_formed.alias("sound")
            )
        )
        all_well_formed = every("sound") & _has_valid_index_range("tree")
        num_trees, max_tree_size, is_valid = trees_df.agg(
            count("*"), F.max("size"), all_well_formed
        ).first()
        if not is_valid:
            return not num_trees and self.root is None
        *_, top_tree_df = _build_merkle_forest(
            skew_join(nodes_df, trees_df.select("tree", "size"), "tree"),
            num_trees,
            max_tree_size,
            self.layout,
        )
        return top_tree_df.agg(F.max("subroot")).first()[0] == self.root

    def proofs(self) -> DataFrame:
        """Return each document's ``doc_id``, ``leaf``, ``subroot`` and inclusion ``proof``.

        A proof has one step per level from the leaf to the root, holding the ``left`` and ``right`` siblings.
        """
        return _with_proofs(self.entries, self.blocks, self.layout).select(
            "doc_id", "leaf", "subroot", "proof"
        )

    def verify(self, docs_df: DataFrame) -> DataFrame:
        """Verify a full or partial copy of the corpus. For each row, return the columns of :meth:`proofs` plus:

        - ``root``: the manifest's root.
        - ``folded_root``: the root recomputed from the row's current content and the recorded siblings.
        - ``verified``: whether the two roots match.

        If several entries share an id, the row is checked against the first with a matching leaf, falling back to the
        first with that id. A row whose id is not in the manifest has no proof and fails verification.
        """
        entry = struct("tree", "index", "leaf")
        by_leaf_df = self.entries.groupBy(col("leaf").alias("shown")).agg(
            F.min(entry).alias("equal")
        )
        by_id_df = self.entries.groupBy(_null_safe_key("doc_id").alias("id")).agg(
            F.min(entry).alias("namesake")
        )
        hashed_df = docs_df.select(
            "doc_id",
            _null_safe_key("doc_id").alias("id"),
            self.layout.leaf().alias("shown"),
        )
        # Materialize the digests so that null checks on the join keys do not hash the texts again.
        matched_df = skew_join(
            skew_join(materialize_and_cleanup(hashed_df), by_leaf_df, "shown", "left"),
            by_id_df,
            "id",
            "left",
        )
        resolved_df = matched_df.select(
            "doc_id", "shown", inline(array(coalesce("equal", "namesake")))
        )
        return (
            _with_proofs(resolved_df, self.blocks, self.layout)
            .withColumn("root", lit(self.root).cast("string"))
            .withColumn(
                "folded_root", compute_root_from_proof(col("shown"), col("proof"))
            )
            .withColumn(
                "verified", coalesce(col("folded_root") == col("root"), lit(False))
            )
            .select(
                "doc_id", "leaf", "subroot", "proof", "root", "folded_root", "verified"
            )
        )

    def missing_from(self, docs_df: DataFrame) -> DataFrame:
        """Return the ``doc_id`` and ``leaf`` of documents that are missing or modified in ``docs_df``."""
        return self.entries.select("doc_id", "leaf").exceptAll(
            docs_df.select("doc_id", self.layout.leaf())
        )


def write_manifest(
    docs_df: DataFrame, folder: str | None = None, layout: MerkleLayout = MerkleLayout()
) -> Manifest:
    """Write the manifest of ``docs_df`` to a new folder, by default under the session's shared scratch directory.

    Texts of any length are hashed map-side and never shuffled. Null and empty fields hash differently, and columns
    outside the layout's fields are ignored. Null sources and ids sort first, and sources compare by their UTF-8 bytes.
    Rows with the same id are ordered by leaf digest, and each duplicate row gets its own leaf.
    """
    spark = docs_df.sparkSession
    folder = folder or new_scratch_dir(docs_df.sparkSession)
    leaves_df = docs_df.groupBy(
        _null_safe_key("source").alias("source"), "doc_id", layout.leaf().alias("leaf")
    ).count()
    leaves_df = materialize_and_cleanup(leaves_df)
    sizes_df = leaves_df.groupBy("source").agg(F.sum("count").alias("size"))
    trees_df = with_position(
        materialize_and_cleanup(_with_start_offset(sizes_df, ["source"], "size")),
        "source",
    )
    trees_df = materialize_and_cleanup(
        trees_df.select(
            "source",
            "size",
            (col("position") - 1).alias("tree"),
            col("start").alias("base"),
        )
    )
    expanded_df = repeat_rows(
        skew_join(
            _with_start_offset(leaves_df, ["source", "doc_id", "leaf"], "count"),
            trees_df,
            "source",
        ),
        "leaf",
    )
    index = (col("start") - col("base") + col("copy")).alias("index")
    entries_df = materialize_and_cleanup(
        expanded_df.select("doc_id", "leaf", "tree", "size", index), f"{folder}/entries"
    )

    num_trees, max_tree_size = trees_df.agg(count("*"), F.max("size")).first()
    blocks_df, subroots_df, top_tree_df = _build_merkle_forest(
        entries_df, num_trees, max_tree_size or 0, layout
    )
    subroot_proofs_df = _with_proofs(subroots_df, top_tree_df, layout).select(
        col("index").alias("tree"), "proof"
    )
    blocks_df = (
        skew_join(blocks_df, subroot_proofs_df, "tree")
        .withColumn("above", concat("above", "proof"))
        .drop("proof")
    )
    materialize_and_cleanup(blocks_df, f"{folder}/blocks")

    # Write the head last, so a partially written manifest cannot be opened.
    layout_struct = make_struct(
        fields=list(layout.fields),
        fan_out=layout.fan_out,
        block_levels=layout.block_levels,
    )
    materialize_and_cleanup(
        top_tree_df.agg(F.max("subroot").alias("root")).select(
            "root", inline(array(layout_struct))
        ),
        f"{folder}/head",
    )
    return Manifest.open(spark, folder)


def compute_root_from_proof(leaf: Column, proof: Column) -> Column:
    """Recompute the Merkle root from a leaf and the siblings in its proof."""
    return aggregate(
        proof,
        leaf,
        lambda node, step: _sha256(concat(step["left"], node, step["right"])),
    )


def proof_digest(proof: Column) -> Column:
    """Hash all siblings in a proof, concatenated level by level from left to right."""
    return _sha256(
        array_join(
            transform(proof, lambda step: concat(step["left"], step["right"])), ""
        )
    )


def _sha256(data: Column) -> Column:
    return sha2(data, 256)


def _null_safe_key(name: str) -> Column:
    """Encode a column as a non-null string join key. String order is preserved and null sorts first."""
    return coalesce(concat(lit("="), col(name).cast("string")), lit(""))


def _with_start_offset(df: DataFrame, order_by: list[str], size_col: str) -> DataFrame:
    """Add ``start``, the sum of ``size_col`` over all preceding rows."""
    start = col("running_total") - col(size_col)
    return running_total(df, order_by, size_col).select(
        *df.columns, start.alias("start")
    )


def _has_valid_index_range(name: str) -> Column:
    """Check that a group's indices have no nulls, a minimum of 0 and a maximum of the row count minus one."""
    has_valid_bounds = F.min(name).eqNullSafe(0) & F.max(name).eqNullSafe(
        count("*") - 1
    )
    return has_valid_bounds & (count(name) == count("*"))


def _build_merkle_forest(
    entries_df: DataFrame, num_trees: int, max_tree_size: int, layout: MerkleLayout
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the lowest blocks of the per-source trees, their subroots, and the lowest blocks of the top-level tree."""
    blocks_df = _build_tree_blocks(
        entries_df.withColumnRenamed("leaf", "node"), max_tree_size, layout
    )
    subroots_df = blocks_df.filter("block = 0").select(
        col("tree").alias("index"), col("subroot").alias("node")
    )
    subroots_df = subroots_df.withColumns(
        {"tree": lit(0).cast("bigint"), "size": lit(num_trees).cast("bigint")}
    )
    return blocks_df, subroots_df, _build_tree_blocks(subroots_df, num_trees, layout)


def _build_tree_blocks(
    nodes_df: DataFrame, max_tree_size: int, layout: MerkleLayout
) -> DataFrame:
    """Build blocks, each with a proof up to its tree's root, from nodes with a ``tree``, tree ``size`` and ``index``.

    ``max_tree_size`` is the largest ``size``. A tree that reaches its root early is a single node in the higher tiers.
    """
    blocks_df = _blocks(nodes_df, layout)
    if max_tree_size <= layout.block_nodes:
        empty_proof = array().cast("array<struct<left:string,right:string>>")
        return materialize_and_cleanup(
            blocks_df.select(
                "tree",
                "block",
                "levels",
                col("node").alias("subroot"),
                empty_proof.alias("above"),
            )
        )
    blocks_df = materialize_and_cleanup(blocks_df)
    size = expr(f"(size - 1) div {layout.block_nodes} + 1").alias("size")
    roots_df = blocks_df.select(
        "tree", size, col("block").alias("index"), "node", col("levels").alias("own")
    )
    parent_blocks_df = _build_tree_blocks(
        roots_df, (max_tree_size - 1) // layout.block_nodes + 1, layout
    )
    block_proofs_df = _with_proofs(roots_df, parent_blocks_df, layout).select(
        "tree", "index", "own", "subroot", "proof"
    )
    return materialize_and_cleanup(
        block_proofs_df.toDF("tree", "block", "levels", "subroot", "above")
    )


def _blocks(nodes_df: DataFrame, layout: MerkleLayout) -> DataFrame:
    """Group nodes into aligned blocks, each with its root ``node`` and the ``levels`` where its tree has several nodes.

    Levels are stored as binary, so substrings are located by byte offset without scanning characters.
    """
    children_length = layout.fan_out * _DIGEST_HEX_LENGTH

    def compute_parent_level(level: Column) -> Column:
        starts = sequence(lit(1), length(level), lit(children_length))
        return array_join(
            transform(
                starts, lambda start: _sha256(substring(level, start, children_length))
            ),
            "",
        ).cast("binary")

    base_level = array_join(
        sort_array(collect_list(struct("index", "node")))["node"], ""
    ).cast("binary")
    blocks_df = nodes_df.groupBy("tree", "size", _block_id(layout)).agg(
        array(base_level).alias("levels")
    )
    top_level = element_at("levels", -1)
    for height in range(layout.block_levels):
        extended_levels = when(
            col("size") > layout.fan_out**height,
            array_append("levels", compute_parent_level(top_level)),
        )
        blocks_df = blocks_df.withColumn("levels", coalesce(extended_levels, "levels"))
    lower_levels = F.slice("levels", 1, F.size("levels") - 1)
    return blocks_df.select(
        "tree",
        "size",
        "block",
        top_level.cast("string").alias("node"),
        lower_levels.alias("levels"),
    )


def _with_proofs(
    nodes_df: DataFrame, blocks_df: DataFrame, layout: MerkleLayout
) -> DataFrame:
    """Look up nodes by ``tree`` and ``index``, adding their ``subroot`` and the ``proof`` steps in ``blocks_df``."""

    def get_siblings(level: Column, height: Column) -> Column:
        position = floor(
            col("index") % layout.block_nodes / F.pow(lit(layout.fan_out), height)
        ).cast("int")
        child_index = position % layout.fan_out
        left = substring(
            level,
            (position - child_index) * _DIGEST_HEX_LENGTH + 1,
            child_index * _DIGEST_HEX_LENGTH,
        )
        right = substring(
            level,
            (position + 1) * _DIGEST_HEX_LENGTH + 1,
            (layout.fan_out - 1 - child_index) * _DIGEST_HEX_LENGTH,
        )
        return make_struct(left=left.cast("string"), right=right.cast("string"))

    joined_df = skew_join(
        nodes_df.select("*", _block_id(layout)), blocks_df, ["tree", "block"], "left"
    )
    return joined_df.select(
        *nodes_df.columns,
        "subroot",
        concat(transform("levels", get_siblings), "above").alias("proof"),
    )


def _block_id(layout: MerkleLayout) -> Column:
    return expr(f"index div {layout.block_nodes}").alias("block")
