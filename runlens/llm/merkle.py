"""Merkle manifests for datasets: a root digest that commits to every row, with compact inclusion proofs.

Each row is a leaf. The leaves of each group (a language, for example) form a tree ordered by id, and the group roots,
or *subroots*, form the top-level tree. A node is the SHA-256 of its children's hex-encoded digests. The manifest stores
each distinct node once, as a record mapping its digest to its children.

Proofs are generated by top-down traversal. The digits of a leaf's rank in base ``fan_out`` select the child at each
level, and the siblings along that path, in reverse order, form the proof. Requests with a common path prefix share the
traversal, so the root is read once rather than once per request, and proving all n leaves reads about n records.
"""

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from runlens.functions.columns import ColumnOrName, with_columns_evaluated_once, let
from runlens.llm.frames import materialize_lookup
from runlens.plans import ordered
from runlens.plans.joins import join_summary
from runlens.plans.materialize import Stages
from runlens.sources.folder import Folder

_DIGEST_BYTES = 32
# Levels are built and traversed in batches called strides. A subtree within a stride is at most this many nodes wide.
_STRIDE_WIDTH = 256
# A level is broadcast only if the leaf count guarantees that it has at most this many records.
_SMALL_LEVEL = 4096
_POSITION_COLUMNS = ["tree", "rank"]
_NODE_SCHEMA = "digest binary, children binary, level int"


@dataclass(frozen=True)
class TreeLayout:
    """The columns hashed into each leaf, the sort and grouping columns, and the maximum children per node."""

    columns: Sequence[str] = ("doc_id", "source", "lang", "n_chars", "text")
    id_column: str = "doc_id"
    group_column: str = "lang"
    fan_out: int = 2

    def __post_init__(self):
        if not 2 <= self.fan_out <= _STRIDE_WIDTH or self.id_column not in self.columns:
            raise ValueError(
                f"fan_out must be from 2 to {_STRIDE_WIDTH}, and a leaf must cover the id"
            )

    def leaf(self) -> Column:
        """Return the row digest. Each value is encoded as ``<UTF-8 byte length>:<text>``, and null as ``-``."""
        values = (F.col(column).cast("string") for column in self.columns)
        encoded = (
            F.coalesce(F.concat(F.octet_length(value), F.lit(":"), value), F.lit("-"))
            for value in values
        )
        return F.sha2(F.concat(*encoded), 256)

    def height(self, n_leaves: int) -> int:
        """Return the height of a tree with ``n_leaves`` leaves. A single leaf is its own root, with height 0."""
        return next(
            n_levels for n_levels in count() if self.fan_out**n_levels >= n_leaves
        )

    def strides(self, height: int) -> list[range]:
        """Split levels 1 through ``height`` into strides."""
        length = self.height(_STRIDE_WIDTH + 1) - 1
        return [
            range(start, min(start + length, height + 1))
            for start in range(1, height + 1, length)
        ]


@dataclass(frozen=True)
class Manifest:
    """A stored manifest. ``root`` is None for an empty dataset."""

    spark: SparkSession
    location: str
    layout: TreeLayout
    root: str | None
    n_leaves: int
    n_groups: int
    # Maximum height of the group trees. Stored level numbers of the top-level tree are offset by this value.
    group_height: int

    @classmethod
    def load(cls, spark: SparkSession, location: str) -> "Manifest":
        """Load a manifest written by ``build_manifest``."""
        metadata = json.loads(Folder(spark, location).read_text("manifest.json"))
        return cls(spark, location, TreeLayout(**metadata.pop("layout")), **metadata)

    def prove(self, requests: DataFrame) -> DataFrame:
        """Return the id, ``leaf``, ``subroot``, ``root`` and inclusion ``proof`` of each leaf with a requested id.

        A proof has one step per level, from leaf to root, with the concatenated ``left`` and ``right`` sibling digests.
        Requests are deduplicated, ids are matched with null-safe equality, and unknown ids produce no rows.
        """
        requested_leaves = self._table("leaves").join(
            requests.select(_null_safe_key(self.layout.id_column, "id")),
            "id",
            "left_semi",
        )
        return self._with_proofs(requested_leaves.select("id", *_POSITION_COLUMNS))

    def verify(self, rows: DataFrame) -> DataFrame:
        """Verify rows against the manifest, returning the ``prove`` columns plus ``folded_root`` and ``verified``.

        A row is verified if its digest and the proof for its id reproduce the root. If several leaves share the id,
        the first with a matching digest is used, falling back to the first with that id. Rows with unknown ids get
        nulls and fail verification. Duplicate rows each get a result, and columns outside the layout are ignored.
        """
        leaves = self._table("leaves")
        first_position = F.min(F.struct(*_POSITION_COLUMNS))
        by_digest = leaves.groupBy(F.col("digest").alias("claim")).agg(
            first_position.alias("equal")
        )
        by_id = leaves.groupBy("id").agg(first_position.alias("namesake"))
        row_digests = rows.select(
            _null_safe_key(self.layout.id_column, "id"),
            self.layout.leaf().alias("claim"),
        )
        joined = join_summary(
            join_summary(row_digests, by_digest.hint("merge"), "claim", "left"),
            by_id.hint("merge"),
            "id",
            "left",
        )
        positions = joined.withColumn("place", F.coalesce("equal", "namesake")).select(
            "id", "place.*", "claim"
        )
        recomputed = with_columns_evaluated_once(
            self._with_proofs(positions, "claim"),
            folded_root=compute_root_from_proof("claim", "proof"),
        ).drop("claim")
        return recomputed.withColumn(
            "verified", F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False))
        )

    def _with_proofs(self, positions: DataFrame, *passthrough_cols: str) -> DataFrame:
        """Build a proof for each leaf position by traversing from the root to the subroots, then to the leaves."""
        stages = Stages(self.spark, "proofs")
        positions = stages.save(positions)
        nodes = self._table("nodes")
        root = F.lit(self.root).cast("string")
        top_height = self.layout.height(self.n_groups)
        top_root = self.spark.range(1).select(
            F.col("id").alias("tree"),
            F.lit(top_height).alias("height"),
            F.unhex(root).alias("digest"),
            F.array().cast("array<struct<left:binary,right:binary>>").alias("path"),
        )
        top_levels = [
            self._level(nodes, self.group_height + level)
            for level in range(1, top_height + 1)
        ]
        subroots = self._descend(
            top_root,
            positions.selectExpr("0L AS tree", "tree AS rank"),
            top_levels,
            stages,
        )
        subroots = subroots.selectExpr(
            "rank AS tree", "digest", "path", "digest AS subroot"
        )
        group_roots = subroots.join(
            self._table("groups").select("tree", "height"), "tree"
        )
        group_levels = [
            self._level(nodes, level) for level in range(1, self.group_height + 1)
        ]
        leaf_paths = self._descend(group_roots, positions, group_levels, stages)

        def hex_encode_step(step: Column) -> Column:
            return F.struct(
                *(_to_hex(step[side]).alias(side) for side in ("left", "right"))
            )

        return positions.join(
            leaf_paths.hint("merge"), _POSITION_COLUMNS, "left"
        ).select(
            F.col("id.value").alias(self.layout.id_column),
            _to_hex("digest").alias("leaf"),
            _to_hex("subroot").alias("subroot"),
            root.alias("root"),
            F.transform(F.reverse("path"), hex_encode_step).alias("proof"),
            *passthrough_cols,
        )

    def _descend(
        self,
        roots: DataFrame,
        targets: DataFrame,
        levels: list[DataFrame],
        stages: Stages,
    ) -> DataFrame:
        """Traverse each tree to its target ranks, tracking ``digest`` and ``path``. ``levels`` starts at level 1."""
        # Materialize the roots; otherwise Spark constant-folds literal roots into the joins, removing the join keys.
        frontier = stages.save(roots.withColumn("rank", F.lit(0).cast("long")))
        fan_out = self.layout.fan_out
        for stride in reversed(self.layout.strides(len(levels))):
            top_rank, bottom_rank = (
                F.expr(f"rank DIV {fan_out**level}")
                for level in (stride[-1], stride[0] - 1)
            )
            routes = targets.groupBy("tree", top_rank.alias("rank")).agg(
                F.collect_set(bottom_rank).alias("targets")
            )
            frontier = frontier.join(routes.hint("merge"), _POSITION_COLUMNS)
            for level in reversed(stride):
                frontier = _descend_level(
                    frontier,
                    levels[level - 1],
                    level,
                    fan_out ** (level - stride[0]),
                    fan_out,
                )
            frontier = (
                frontier.drop("targets")
                if stride[0] == 1
                else stages.save(frontier.drop("targets"))
            )
        return frontier

    def _level(self, nodes: DataFrame, level: int) -> DataFrame:
        if level > self.group_height:
            max_nodes = (
                self.n_groups // self.layout.fan_out ** (level - self.group_height) + 1
            )
        else:
            max_nodes = self.n_leaves // self.layout.fan_out**level + self.n_groups
        return (
            nodes.filter(F.col("level") == level)
            .drop("level")
            .hint("broadcast" if max_nodes <= _SMALL_LEVEL else "merge")
        )

    def _table(self, name: str) -> DataFrame:
        # An empty nodes table has no files to infer the schema from.
        reader = (
            self.spark.read.schema(_NODE_SCHEMA) if name == "nodes" else self.spark.read
        )
        return reader.parquet(f"{self.location}/{name}")


def build_manifest(
    rows: DataFrame, location: str, layout: TreeLayout = TreeLayout()
) -> Manifest:
    """Write a manifest of ``rows`` to a new folder. Text is read once, regardless of length, and never shuffled.

    Groups and ids are sorted ascending with nulls first, comparing strings by UTF-8 bytes. Ties are broken by digest,
    and each duplicate row gets its own leaf. The last node of a level may have as few as one child. Columns outside the
    layout are ignored, and empty input has no root. The folder contains the ``leaves``, ``groups`` and ``nodes``
    tables. ``manifest.json`` is written last as a commit marker, so a partial build is never mistaken for a manifest.
    """
    spark = rows.sparkSession
    folder = Folder(spark, location).create()

    def write_and_reload(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(folder.url(name))
        return spark.read.schema(df.schema).parquet(folder.url(name))

    with Stages(spark, "manifest") as stages:
        keys = (
            _null_safe_key(layout.group_column, "group"),
            _null_safe_key(layout.id_column, "id"),
            layout.leaf().alias("digest"),
        )
        numbered, n_leaves = ordered.number_and_count(
            stages.save(rows.select(*keys)), ["group", "id", "digest"]
        )
        groups = numbered.groupBy("group").agg(
            F.min("row_no").alias("first"), F.count("*").alias("size")
        )
        groups, n_groups = ordered.number_and_count(groups, ["first"])
        widths = F.array(
            *(
                F.lit(layout.fan_out**level)
                for level in range(layout.height(n_leaves) + 1)
            )
        )
        height = F.size(F.filter(widths, lambda width: width < F.col("size"))).alias(
            "height"
        )
        groups = write_and_reload(
            groups.select(
                "group", "first", "size", F.expr("row_no - 1 AS tree"), height
            ),
            "groups",
        )
        [group_height] = groups.agg(F.zeroifnull(F.max("height"))).first()

        ranked = numbered.join(materialize_lookup(stages, groups), "group")
        leaves = write_and_reload(
            ranked.selectExpr(
                "id", "digest", "tree", "row_no - first AS rank", "height"
            ),
            "leaves",
        )
        subroots, records = _build_trees(leaves, layout, group_height, stages)
        top_height = layout.height(n_groups)
        top_leaves = subroots.selectExpr(
            "0L AS tree", "tree AS rank", "digest", f"{top_height} AS height"
        )
        roots, top_records = _build_trees(top_leaves, layout, top_height, stages)

        nodes = records.union(
            top_records.withColumn("level", F.col("level") + group_height)
        )
        nodes = nodes.selectExpr(
            "unhex(sha2(children, 256)) AS digest",
            "unhex(children) AS children",
            "level",
        )
        nodes.distinct().write.partitionBy("level").parquet(folder.url("nodes"))
        [root] = roots.agg(F.max("digest")).first()
    metadata = {
        "root": root,
        "n_leaves": n_leaves,
        "n_groups": n_groups,
        "group_height": group_height,
    }
    folder.create_text(
        "manifest.json", json.dumps(metadata | {"layout": asdict(layout)})
    )
    return Manifest.load(spark, folder.location)


def compute_root_from_proof(leaf: ColumnOrName, proof: ColumnOrName) -> Column:
    """Compute the root digest from a leaf and its inclusion proof. Does not require a manifest."""
    return F.aggregate(
        proof,
        leaf,
        lambda digest, step: F.sha2(F.concat(step["left"], digest, step["right"]), 256),
    )


def proof_digest(proof: ColumnOrName) -> Column:
    """Return the SHA-256 of a proof's digests, concatenated from leaf to root and from left to right."""
    return F.sha2(
        F.array_join(
            F.transform(proof, lambda step: F.concat(step["left"], step["right"])), ""
        ),
        256,
    )


def _build_trees(
    nodes: DataFrame, layout: TreeLayout, height: int, stages: Stages
) -> tuple[DataFrame, DataFrame]:
    """Build the trees bottom-up, returning the roots and a ``level, children`` record for each internal node.

    Both the input leaves and the roots have ``tree, rank, digest, height``. Each stride takes one shuffle, which
    collects the nodes of each subtree into a single row. All levels of the stride are then computed within that row.
    """

    def build_level(acc: Column, level: Column) -> Column:
        def build_parents(sibling_groups: Column) -> Column:
            records = F.transform(
                sibling_groups,
                lambda children: F.struct(
                    level.alias("level"), children.alias("children")
                ),
            )
            parents = F.transform(
                sibling_groups, lambda children: F.sha2(children, 256)
            )
            return F.struct(
                parents.alias("digests"),
                F.concat(acc["records"], records).alias("records"),
            )

        starts = F.sequence(F.lit(1), F.size(acc["digests"]), F.lit(layout.fan_out))
        sibling_groups = F.transform(
            starts,
            lambda start: F.array_join(
                F.slice(acc["digests"], start, layout.fan_out), ""
            ),
        )
        return F.when(
            level <= F.col("height"), let(sibling_groups, build_parents)
        ).otherwise(acc)

    empty_records = (
        F.array().cast("array<struct<level:int,children:string>>").alias("records")
    )
    records = [nodes.limit(0).select(F.inline(empty_records))]
    for stride in layout.strides(height):
        top_rank = F.expr(f"rank DIV {layout.fan_out ** len(stride)}").alias("rank")
        sorted_digests = F.sort_array(F.collect_list(F.struct("rank", "digest")))[
            "digest"
        ].alias("digests")
        subtree = F.aggregate(
            F.lit(list(stride)), F.struct("digests", empty_records), build_level
        ).alias("grown")
        subtrees = stages.save(
            nodes.groupBy("tree", "height", top_rank)
            .agg(sorted_digests)
            .select(*_POSITION_COLUMNS, "height", subtree)
        )
        records.append(subtrees.select(F.inline("grown.records")))
        nodes = subtrees.selectExpr(
            *_POSITION_COLUMNS, "height", "grown.digests[0] AS digest"
        )
    return nodes, reduce(DataFrame.union, records)


def _descend_level(
    frontier: DataFrame, records: DataFrame, level: int, width: int, fan_out: int
) -> DataFrame:
    """Expand each frontier node into the children whose subtrees, ``width`` nodes wide, contain any of ``targets``.

    Trees shorter than ``level`` keep their digest and path. A missing record yields null digests, so any proof that
    depends on it fails.
    """
    offset = f"int(rank % {fan_out}) * {_DIGEST_BYTES}"
    left = f"substring(children, 1, {offset})"
    right = f"substring(children, {offset} + {_DIGEST_BYTES} + 1)"
    updates = {
        "digest": f"if(height < {level}, digest, substring(children, {offset} + 1, {_DIGEST_BYTES}))",
        "path": f"if(height < {level}, path, concat(path, array(named_struct('left', {left}, 'right', {right}))))",
        "targets": f"filter(targets, target -> target DIV {width} = rank)",
    }
    return (
        frontier.join(records, "digest", "left")
        .withColumn(
            "rank",
            F.expr(
                f"explode(array_distinct(transform(targets, target -> target DIV {width})))"
            ),
        )
        .withColumns({name: F.expr(sql) for name, sql in updates.items()})
        .drop("children")
    )


def _null_safe_key(column: str, name: str) -> Column:
    """Wrap a column in a struct so that nulls sort first and match in joins."""
    return F.struct(F.col(column).alias("value")).alias(name)


def _to_hex(digests: ColumnOrName) -> Column:
    return F.lower(F.hex(digests))
