"""Classes of near duplicates: the connected components of an exact Jaccard self-join.

1. Sets that share too few sketch blocks with all the corpus together can have no partner.
2. The others collapse into one node per distinct set. Each offers its ``reach + 1`` rarest blocks,
   which two linked nodes are sure to have one of in common (see ``parity_sketch``).
3. Each block's most typical node leads it, and is verified against the nodes that follow it in any
   block. This ties a group of near copies together with comparisons in proportion to its size.
4. A leader's followers that are still in different components are compared by Hamming distance,
   tile by tile, and verified if they are close. No link that could change a component is skipped.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.llm.arrays import hash_shingles
from forecourt.llm.expressions import document_key, indices, text_bytes
from forecourt.llm.parity_sketch import (
    FOLDED_WORDS,
    SimilarityConfig,
    compute_folded_sketch,
)
from forecourt.llm.shared_keys import count_shared_keys
from forecourt.llm.steps import (
    make_arrow_udf,
    chunk_by_size,
    get_unused_column_name,
    repartition_for_compute,
    store,
)
from forecourt.operators.components import connected_components
from forecourt.operators.joins import join_null_safe

# Coarse sketches screen all documents cheaply. Fine ones keep shared passages from making pairs.
_COARSE, _FINE = 2, 16
_TEXT_BYTES_PER_BUCKET = 1 << 22
_TILE_NODES = 512
_LINKS_PER_TASK = 1 << 20


def cluster_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Per row: ``doc_id``, ``n_shingles``, and ``component_id``, the least id that links lead to.

    Shingles are compared by 64-bit hashes. A similarity exactly at the limit links. Null texts and
    texts without words have no shingles and link with nothing. Texts of any length are compared
    whole. Repeated rows link like any copies, while different texts under one id stay apart. Rows
    with a null id link as usual, and ``component_id`` is null only if all in the class lack one.
    Other columns are ignored, and an empty table gives no rows.
    """
    first = F.col("first")
    component_id = F.when(~first["lacks_id"], first["id"]).alias("component_id")
    return _with_cluster_representative(docs, similarity).select(
        "doc_id", "n_shingles", component_id
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row, with all its columns, of each class of :func:`near_duplicate_classes`.

    That is the one of the least id; a hash of the text settles ties, and null ids come last. Rows
    with the same id and text are one document, and stay once even if they have no words.
    """
    classes = _with_cluster_representative(docs, similarity)
    later = store(classes.filter(F.col("key") != F.col("first")).select("key.*"))
    # A struct key would be cast for the join, and the texts then be shuffled a second time.
    key = {
        get_unused_column_name(docs, part): document_key()[part]
        for part in later.columns
    }
    distinct = docs.withColumns(key).dropDuplicates(list(key))
    return distinct.join(later.toDF(*key), list(key), "left_anti").drop(*key)


def _with_cluster_representative(
    docs: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Per row: ``doc_id``, ``n_shingles``, its ``key`` and the ``first`` key of its class."""
    screened = store(_prefilter_candidates(docs, similarity))
    suspects = screened.filter(F.col("digest").isNotNull())
    nodes = store(
        suspects.groupBy("digest")
        .agg(F.min("key").alias("key"), F.first("shingles").alias("shingles"))
        .withColumn("node", F.monotonically_increasing_id())
    )
    members = _with_component(
        nodes.drop("shingles"), _cluster_similar_nodes(nodes, similarity)
    )
    firsts = members.groupBy("component").agg(F.min("key").alias("first"))
    classes = join_null_safe(members, firsts, ["component"], "inner").select(
        "digest", "first"
    )
    columns = ["doc_id", "n_shingles", "key"]
    loners = screened.filter(F.col("digest").isNull()).select(
        *columns, F.col("key").alias("first")
    )
    return loners.union(suspects.join(classes, "digest").select(*columns, "first"))


def _prefilter_candidates(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Every row's ``n_shingles``, with its ``shingles`` and their ``digest`` if it may link."""

    def blocks_of(text: bytes) -> list[np.ndarray]:
        shingles = hash_shingles(text, similarity.shingle_words)
        return [blocks for _, blocks in similarity.sketches(shingles, _COARSE)]

    def measure(text: bytes, shared: int | None) -> tuple[int, bytes | None]:
        shingles = hash_shingles(text, similarity.shingle_words)
        sketches = similarity.sketches(shingles, _COARSE) if shared else []
        may_link = any(len(blocks) - shared <= reach for reach, blocks in sketches)
        return len(shingles), shingles.tobytes() if may_link else None

    texts = docs.select(
        "doc_id", document_key().alias("key"), text_bytes().alias("text")
    )
    texts = texts.withColumn("owner", F.col("key.content"))
    slot_count = (
        1
        + (texts.agg(F.sum(F.length("text"))).first()[0] or 0) // _TEXT_BYTES_PER_BUCKET
    )
    sharing = store(
        count_shared_keys(texts.select("owner", "text"), blocks_of, slot_count)
    )
    measured = make_arrow_udf(measure, "n_shingles long, shingles binary")(
        "text", "shared"
    )
    return (
        texts.join(sharing, "owner", "left")
        .select("doc_id", "key", measured.alias("set"))
        .select(
            "doc_id",
            "key",
            "set.*",
            F.unhex(F.sha2("set.shingles", 256)).alias("digest"),
        )
    )


def _cluster_similar_nodes(nodes: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Map linked nodes to the ``root`` of their component."""
    offers = store(_select_rarest_blocks(nodes, similarity))
    leaders = offers.groupBy("block").agg(
        F.min(F.struct("unique", "node"))["node"].alias("leader")
    )
    followers = store(
        join_null_safe(offers, leaders, ["block"], "inner")
        .filter(F.col("node") != F.col("leader"))
        .select("node", "leader")
        .distinct()
    )
    roots = _compute_components(
        _verify_pairs(followers.toDF("node", "other"), nodes, similarity)
    )

    divided = store(_find_split_group_members(_with_component(followers, roots), nodes))
    if divided.isEmpty():
        return roots
    bridges = _verify_pairs(
        _generate_candidate_pairs(divided, similarity), nodes, similarity
    )
    return _compute_components(bridges.union(roots))


def _select_rarest_blocks(nodes: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Of each sketch's ``reach + 1`` rarest blocks: the shared ones, and the ``unique`` count."""
    sketches = make_arrow_udf(
        lambda shingles: similarity.sketches(np.frombuffer(shingles, np.uint64), _FINE),
        "array<struct<reach: int, blocks: array<long>>>",
    )
    blocks = (
        nodes.select("node", sketches("shingles").alias("sketches"))
        .select("node", F.posexplode("sketches").alias("band", "sketch"))
        .select("node", "band", "sketch.*", F.size("sketch.blocks").alias("width"))
        .select("node", "band", "reach", "width", F.explode("blocks").alias("block"))
    )
    shared = store(blocks.groupBy("block").count().filter(F.col("count") > 1))
    rarest_first = F.sort_array(F.collect_list(F.array("count", "block")))
    wanted = F.greatest(F.col("reach") + 1 - F.col("unique"), F.lit(0))
    return (
        blocks.join(shared, "block")
        .groupBy("node", "band", "reach", "width")
        .agg(
            rarest_first.alias("shared"),
            (F.col("width") - F.count("*")).alias("unique"),
        )
        .select(
            "node", "unique", F.explode(F.slice("shared", 1, wanted)).alias("counted")
        )
        .select("node", "unique", F.col("counted")[1].alias("block"))
    )


def _find_split_group_members(followers: DataFrame, nodes: DataFrame) -> DataFrame:
    """The followers of leaders that have them in several components, with ``size`` and ``sketch``.

    Each also learns its group's largest component, ``main``, and the numbers of all ``members`` and
    of the ``outsiders`` to that component.
    """
    groups = (
        followers.groupBy("leader", "component")
        .count()
        .groupBy("leader")
        .agg(
            F.max(F.struct("count", "component"))["component"].alias("main"),
            F.sum("count").alias("members"),
            (F.sum("count") - F.max("count")).alias("outsiders"),
        )
        .filter(F.col("outsiders") > 0)
    )
    sketches = nodes.select(
        "node",
        (F.length("shingles") / 8).cast("long").alias("size"),
        make_arrow_udf(compute_folded_sketch, "array<long>")("shingles").alias(
            "sketch"
        ),
    )
    return join_null_safe(followers, groups, ["leader"], "inner").join(sketches, "node")


def _generate_candidate_pairs(
    divided: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """The pairs across the components of a group that their sizes and sketches do not rule out.

    Each has a node outside the group's main component. Those outsiders and all members are laid out
    as a grid, so that a tile has a bounded number of both.
    """
    # As columns that cannot be null, a sketch's words are compared in one short, compiled loop.
    words = {
        f"word{at}": F.coalesce(F.get("sketch", at), F.lit(0))
        for at in range(FOLDED_WORDS)
    }
    tile = ["leader", "outsiders", "members"]

    def tiled(rows: DataFrame, along: str, across: str) -> DataFrame:
        own, other = (
            F.ceil(F.col(side) / _TILE_NODES).cast("int") for side in (along, across)
        )
        placed = rows.withColumns({along: F.pmod(F.xxhash64("node"), own), **words})
        return placed.withColumn(across, F.explode(indices(other))).transform(
            repartition_for_compute, *tile
        )

    def both(name: str) -> tuple[Column, Column]:
        return F.col(f"a.{name}"), F.col(f"b.{name}")

    outsiders = tiled(
        divided.filter(F.col("component") != F.col("main")), "outsiders", "members"
    )
    sizes, (own, other), percent = both("size"), both("component"), similarity.percent
    distance = sum(
        F.bit_count(first.bitwiseXOR(second)) for first, second in map(both, words)
    )
    return (
        outsiders.alias("a")
        .join(tiled(divided, "members", "outsiders").alias("b"), tile)
        .filter((other == F.col("b.main")) | (own < other))
        .filter(100 * F.least(*sizes) >= percent * F.greatest(*sizes))
        .filter((100 + percent) * distance <= (100 - percent) * sum(sizes))
        .select("a.node", F.col("b.node").alias("other"))
        .distinct()
    )


def _verify_pairs(
    pairs: DataFrame, nodes: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """The pairs of ``node`` and ``other`` whose sets really link."""
    others = nodes.select(
        F.col("node").alias("other"), F.col("shingles").alias("others")
    )
    links = make_arrow_udf(similarity.links, "boolean")
    with_sets = pairs.join(nodes.select("node", "shingles"), "node").join(
        others, "other"
    )
    return with_sets.filter(links("shingles", "others")).select("node", "other")


def _with_component(rows: DataFrame, roots: DataFrame) -> DataFrame:
    joined = rows.join(roots, "node", "left")
    return joined.withColumn("component", F.coalesce("root", "node")).drop("root")


def _compute_components(links: DataFrame) -> DataFrame:
    """Connected components. Tasks first contract a bounded share each, which saves most passes."""
    links = store(links)
    shares = links.coalesce(1 + links.count() // _LINKS_PER_TASK)
    return connected_components(
        shares.mapInArrow(_contract_edges, "node long, root long")
    )


def _contract_edges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace links by stars that connect the same nodes."""
    for chunk in chunk_by_size(batches, len, _LINKS_PER_TASK):
        nodes, ends = np.unique(
            pa.Table.from_batches(chunk).columns, return_inverse=True
        )
        root = np.arange(len(nodes))
        while np.ptp(tops := root[ends], axis=0).any():
            np.minimum.at(root, tops.max(axis=0), tops.min(axis=0))
            while (root[root] != root).any():
                root = root[root]
        yield pa.record_batch({"node": nodes, "root": nodes[root]})
