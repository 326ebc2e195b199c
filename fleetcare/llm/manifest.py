"""A Merkle manifest of a dataset, and proofs that rows found later still belong to it.

Every row is a leaf. The leaves of each group (such as a source) form a tree of their own, and the
roots of those trees form one more tree, whose root stands for the whole dataset. All levels are
stored as rows that name their parent. A recursive query climbs from the leaves to the root: at each
step it appends the digests of the siblings and folds the digest found today into its parent's.

Leaves with the same parent share the rest of their way up, so they climb as one row that holds
each one's folded digest. This keeps the climb small next to the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetcare.operators.partitions import partitions_for
from fleetcare.session import run_dir

FANOUT = 16
FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
PARTITION_BITS = 33  # monotonically increasing ids hold the partition above these bits

DIGEST = 32  # bytes

#: ``runs`` are the lowest inner nodes with their leaves, ``nodes`` all inner nodes above them. A node
#: without children stands for a group's root and passes on what it gets. Digests travel as bytes,
#: but enter other digests as hex text.
CLIMB_SQL = f"""
WITH RECURSIVE climb(id, next, slot, siblings, folded, subroot, root) AS (
    SELECT id, parent, slot, X'', folded, CAST(NULL AS BINARY), digest FROM {{runs}}
    UNION ALL
    SELECT c.id, n.parent, n.slot,
           CASE WHEN n.children IS NULL THEN c.siblings
                ELSE concat(c.siblings, substring(n.children, 1, c.slot * {DIGEST}), substring(n.children, (c.slot + 1) * {DIGEST} + 1)) END,
           CASE WHEN n.children IS NULL THEN c.folded
                ELSE transform(c.folded, f -> unhex(sha2(lower(hex(concat(
                    substring(n.children, 1, c.slot * {DIGEST}), f, substring(n.children, (c.slot + 1) * {DIGEST} + 1)))), 256))) END,
           CASE WHEN n.children IS NULL THEN n.digest ELSE c.subroot END,
           n.digest
    FROM climb c JOIN {{nodes}} n ON n.id = c.next
)
SELECT id, siblings, folded, subroot, root FROM climb WHERE next IS NULL
"""


def text(digests: Column) -> Column:
    """Digests as hex text."""
    return F.lower(F.hex(digests))


def digest(content: Column) -> Column:
    return F.unhex(F.sha2(content, 256))


def others(children: Column, slot: Column) -> tuple[Column, Column]:
    """The digests before and after one of the children."""
    return F.substring(children, F.lit(1), slot * DIGEST), F.substring(children, (slot + 1) * DIGEST + 1, F.lit(FANOUT * DIGEST))


def leaf_digest(values: list[Column]) -> Column:
    """SHA-256 of the values, each as byte count, colon and text, or ``-`` for null."""
    texts = [v.cast("string") for v in values]
    return digest(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]))


def joined(digests: Column) -> Column:
    """An array of digests as one value."""
    return F.unhex(F.array_join(F.transform(digests, F.hex), ""))


def numbered(rows: DataFrame, path: str, order: list[str]) -> DataFrame:
    """``rows`` with their ``number`` (from 0) within their ``tree`` in the given order, and the
    ``width``, the number of rows of that tree. The sorted rows are stored at ``path``. A tree with
    most of the rows spreads over many partitions; only counts per tree and partition are summed."""
    keys = ["tree", *order]
    rows.repartitionByRange(partitions_for(rows), *keys).sortWithinPartitions(*keys).withColumn("at", F.monotonically_increasing_id()).write.parquet(path)
    placed = rows.sparkSession.read.parquet(path).withColumn("part", F.shiftright("at", PARTITION_BITS))
    tree = Window.partitionBy("tree")
    starts = placed.groupBy("tree", "part").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("n")).select(
        "tree", "part",
        (F.coalesce(F.sum("n").over(tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)) - F.col("first")).alias("shift"),
        F.sum("n").over(tree).alias("width"),
    )
    return placed.join(starts, ["tree", "part"]).select(*rows.columns, (F.col("at") + F.col("shift")).alias("number"), "width")


def linked(level: int) -> list[Column]:
    """Id, parent and place below the parent of a node given by ``tree``, ``number`` and ``width``
    (nodes of that level in its tree). The last node of a group's tree leads to the group's root."""
    up = F.concat("tree", F.lit(f"/{level + 1}/"), F.floor(F.col("number") / FANOUT).cast("string"))
    top = F.when(F.col("tree") != "", F.concat(F.lit("^"), "tree"))
    return [
        F.concat("tree", F.lit(f"/{level}/"), F.col("number").cast("string")).alias("id"),
        F.when(F.col("width") > 1, up).otherwise(top).alias("parent"),
        (F.col("number") % FANOUT).cast("int").alias("slot"),
    ]


def store_levels(below: DataFrame, widest: int, level: int, path: str) -> list[DataFrame]:
    """Build and store the levels above ``below`` until each tree has one node; returns them."""
    levels = []
    while widest > 1:
        level, widest = level + 1, -(-widest // FANOUT)
        children = joined(F.transform(F.sort_array(F.collect_list(F.struct("number", "digest"))), lambda c: c["digest"]))
        above = below.filter("width > 1").groupBy("tree", F.floor(F.col("number") / FANOUT).alias("up")).agg(F.max("width").alias("below"), children.alias("children"))
        above = above.select("tree", F.col("up").alias("number"), F.ceil(F.col("below") / FANOUT).alias("width"), "children", digest(text(F.col("children"))).alias("digest"))
        above.select("*", *linked(level)).write.parquet(f"{path}/level_{level}")
        below = below.sparkSession.read.parquet(f"{path}/level_{level}")
        levels.append(below)
    return levels


def widest(rows: DataFrame) -> int:
    return rows.agg(F.max("width")).first()[0] or 0


def build_manifest(docs: DataFrame, path: str, found: Column | None = None, id_col: str = "doc_id", group_col: str = "source", text_col: str = "text", fields: list[str] = FIELDS) -> tuple[DataFrame, DataFrame]:
    """Store the manifest of ``docs`` under ``path`` (a new folder); returns its ``runs`` and ``nodes``.

    ``found`` gives the text as somebody finds it today, by default the stored one. Rows follow
    their id within their group, null first; rows with equal ids follow their digests. Other columns
    than ``fields`` count for nothing."""
    spark = docs.sparkSession
    now = [found if found is not None and c == text_col else F.col(c) for c in fields]
    leaves = docs.select(
        F.coalesce(F.concat(F.lit("="), F.col(group_col).cast("string")), F.lit("-")).alias("tree"), F.col(id_col).alias("doc_id"),
        leaf_digest([F.col(c) for c in fields]).alias("leaf"), F.nullif(leaf_digest(now), leaf_digest([F.col(c) for c in fields])).alias("found"), F.monotonically_increasing_id().alias("row"),
    )
    leaves.write.parquet(f"{path}/unsorted")
    placed = numbered(spark.read.parquet(f"{path}/unsorted"), f"{path}/leaves", ["doc_id", "leaf", "row"])

    members = F.sort_array(F.collect_list(F.struct("number", "doc_id", "leaf", "found")))
    runs = placed.groupBy("tree", F.floor(F.col("number") / FANOUT).alias("run")).agg(F.max("width").alias("n"), members.alias("leaves"))
    runs = runs.withColumn("children", joined(F.col("leaves.leaf")))
    alone = F.col("n") == 1
    found = F.transform("leaves", lambda leaf: F.coalesce(leaf["found"], leaf["leaf"]))

    def fold(leaf: Column, i: Column) -> Column:
        before, after = others(F.col("children"), i)
        return digest(text(F.concat(before, leaf, after)))

    runs = runs.select(
        "tree", F.col("run").alias("number"), F.ceil(F.col("n") / FANOUT).alias("width"), F.col("leaves.doc_id").alias("doc_ids"), "children",
        F.when(alone, F.col("children")).otherwise(digest(text(F.col("children")))).alias("digest"),
        F.when(alone, found).otherwise(F.transform(found, fold)).alias("folded"),
    )
    runs.select("*", *linked(1)).write.parquet(f"{path}/level_1")
    runs = spark.read.parquet(f"{path}/level_1")

    inner = store_levels(runs, widest(runs), 1, path)
    tops = [level.filter("width = 1").select(F.lit("").alias("tree"), F.col("tree").alias("group"), "digest") for level in [runs, *inner]]
    roots = tops[0]
    for top in tops[1:]:
        roots = roots.unionByName(top)
    numbered(roots, f"{path}/groups", ["group"]).select("*", *linked(0)).withColumn("id", F.concat(F.lit("^"), "group")).write.parquet(f"{path}/roots")
    roots = spark.read.parquet(f"{path}/roots")

    nodes = roots.select("id", "parent", "slot", F.lit(None).cast("binary").alias("children"), "digest")
    for level in [*inner, *store_levels(roots, widest(roots), 0, f"{path}/top")]:
        nodes = nodes.unionByName(level.select("id", "parent", "slot", "children", "digest"))
    return runs, nodes


def verify(runs: DataFrame, nodes: DataFrame, path: str) -> DataFrame:
    """Climb from every leaf to the root. Returns per row of the dataset ``doc_id``, ``leaf``,
    ``subroot``, ``root``, ``proof`` (the siblings' digests from the leaf up), ``folded_root`` and
    ``verified``, whether what is found today leads to the stored root. The climb is stored at
    ``path``."""
    spark, limit = runs.sparkSession, "spark.sql.cteRecursionRowLimit"
    before = spark.conf.get(limit, None)
    spark.conf.set(limit, "-1")  # a climb has as many rows as the dataset
    try:
        spark.sql(CLIMB_SQL, runs=runs, nodes=nodes).write.parquet(path)
    finally:
        spark.conf.unset(limit) if before is None else spark.conf.set(limit, before)
    rows = runs.select("id", "doc_ids", "children").join(spark.read.parquet(path), "id").select("*", F.posexplode("doc_ids").alias("i", "doc_id"))
    folded = F.col("folded")[F.col("i")]
    return rows.select(
        "doc_id", text(F.substring("children", F.col("i") * DIGEST + 1, F.lit(DIGEST))).alias("leaf"), text(F.col("subroot")).alias("subroot"), text(F.col("root")).alias("root"),
        text(F.concat(*others(F.col("children"), F.col("i")), "siblings")).alias("proof"), text(folded).alias("folded_root"), (folded == F.col("root")).alias("verified"),
    )


def verified_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The manifest of all documents, checked against a copy in which every fifth one, by the
    checksum of its id, has lost its capital letters."""
    docs, path = spark.read.parquet(f"{tables_dir}/documents.parquet"), run_dir(spark, "manifest")
    hit = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    found = F.when(hit, F.translate("text", UPPER, LOWER)).otherwise(F.col("text"))
    checked = verify(*build_manifest(docs, path, found), f"{path}/climb")
    return checked.select("doc_id", "leaf", "subroot", "root", F.sha2("proof", 256).alias("proof_sha256"), "folded_root", "verified")
