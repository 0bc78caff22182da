"""How far the sources of a language differ in their words.

Every language keeps the terms that enough of its documents hold.  A source
gives each kept term a smoothed share of its words, in billionths; two sources
are as far apart as their shares differ, summed over all kept terms, and a
source's own terms are those with a larger share than in the whole language.

The counts form a matrix of sources by terms, mostly zeros.  It is cut into
tiles of bounded size, and each tile becomes a quadtree: a square is divided in
four until it is all zero or small.  Pairs of sources descend the tree
together, and only squares in which one of them has a count are looked at term
by term.  Where both have none, each term adds the same difference, so the
number of such terms gives their part of the sum.

Only integers are used, so results are exact.  Defined results: a null text,
language or source is an empty one; a source without kept terms has a count of
zero for each of them; in a language without kept terms all sources are at
distance zero; an empty table gives an empty result.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.planning import broadcast_small, materialize
from .utf8 import slices

LEAST_DOCUMENTS = 30
LISTED_TERMS = 50
BILLION = 1_000_000_000
# Added to every count, so that a term which a source lacks has a share too.
SMOOTHING = 5

# ASCII letters and everything beyond ASCII, in lower-cased UTF-8.
_TERM = re.compile(rb"[a-z\x80-\xff]+")
_BREAK = re.compile(rb"[^a-z\x80-\xff]")
# Bytes of a text whose terms are listed at once, and terms that a task holds before it passes their counts on.
TEXT_BYTES = 1 << 20
HELD_TERMS = 1 << 18

TILE_TERMS = 4096
TILE_SOURCES = 512
LEAF = 16
LEAVES_AT_ONCE = 1000


def terms_of(text: bytes):
    """The terms of a text, in lists of bounded size."""
    text, at = text.lower(), 0
    while at < len(text):
        cut = _BREAK.search(text, at + TEXT_BYTES)
        end = cut.start() if cut else len(text)
        yield _TERM.findall(text, at, end)
        at = end


def term_counts(docs: DataFrame) -> DataFrame:
    """(lang, source, term, n, documents): partial counts of every term, several rows for each."""
    def run(batches):
        held, size = defaultdict(lambda: (Counter(), Counter())), 0

        def counted():
            for (lang, source), (n, documents) in held.items():
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(n), pa.string()), pa.array([source] * len(n), pa.string()),
                     pa.array(list(n), pa.binary()).cast(pa.string()), pa.array(list(n.values()), pa.int64()),
                     pa.array([documents[t] for t in n], pa.int64())], ["lang", "source", "term", "n", "documents"])
            held.clear()

        for batch in batches:
            for part in slices(batch, "text", 4 << 20):
                for lang, source, text in zip(*(part.column(c).to_pylist() for c in ("lang", "source", "text"))):
                    n, documents = held[lang, source]
                    before, seen = len(n), set()
                    for terms in terms_of(text):
                        n.update(terms)
                        seen.update(terms)
                    documents.update(seen)
                    size += len(n) - before
                    if size >= HELD_TERMS:
                        yield from counted()
                        size = 0
        yield from counted()

    return docs.withColumn("text", F.col("text").cast("binary")).mapInArrow(
        run, "lang string, source string, term string, n bigint, documents bigint")


def share(n: Column, total: Column, terms: Column) -> Column:
    """A count's smoothed share of all counts, in billionths, from 1."""
    above = F.lit(BILLION).cast("decimal(10,0)") * (n + SMOOTHING).cast("decimal(19,0)")
    below = (total + SMOOTHING * terms).cast("decimal(19,0)")
    return F.when(terms > 0, 1 + F.call_function("div", above, below))


# ---------------------------------------------------------------- one tile

def quadtree(filled: np.ndarray) -> list[np.ndarray]:
    """Which squares hold a count: levels from one square down to those of LEAF by LEAF cells."""
    side = 1 << (max(filled.shape) // LEAF - 1).bit_length()
    leaves = np.zeros((side, side), bool)
    found = filled.reshape(filled.shape[0] // LEAF, LEAF, -1, LEAF).any(axis=(1, 3))
    leaves[:found.shape[0], :found.shape[1]] = found
    levels = [leaves]
    while len(levels[0]) > 1:
        half = len(levels[0]) // 2
        levels.insert(0, levels[0].reshape(half, 2, half, 2).any(axis=(1, 3)))
    return levels


def joint_leaves(levels: list[np.ndarray], rows: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(rows, other rows, columns) of every pair of leaves of which at least one holds a count; rows <= other rows < ``rows``."""
    a, b, column = np.zeros((3, 1), int)
    below = np.array([(x, y, z) for x in (0, 1) for y in (0, 1) for z in (0, 1)]).T
    for depth, level in enumerate(levels):
        if depth:
            a, b, column = ((2 * v[:, None] + d).ravel() for v, d in zip((a, b, column), below))
        inside = b << (len(levels) - 1 - depth) < rows  # the square may be higher than the matrix
        met = (a <= b) & inside & (level[a, column] | level[b, column])
        a, b, column = a[met], b[met], column[met]
    return a, b, column


def tile_distances(shares: np.ndarray, filled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each two rows: their differences summed over the columns in which one is filled, and how many those are.

    Rows and columns are padded to whole leaves with cells that aren't filled.
    Only cells with row <= other row are sure to be set.
    """
    order = np.argsort(-filled.sum(axis=0), kind="stable")  # brings the zeros together
    shares, filled = shares[:, order], filled[:, order]
    rows, columns = (n // LEAF for n in shares.shape)
    cells, marks = (x.reshape(rows, LEAF, columns, LEAF).swapaxes(1, 2) for x in (shares, filled))
    sums, met = np.zeros((2, rows, rows, LEAF, LEAF), np.int64)
    leaves = joint_leaves(quadtree(filled), rows)
    for start in range(0, len(leaves[0]), LEAVES_AT_ONCE):
        a, b, column = (v[start:start + LEAVES_AT_ONCE] for v in leaves)
        either = marks[a, column][:, :, None] | marks[b, column][:, None]
        apart = np.abs(cells[a, column][:, :, None] - cells[b, column][:, None])
        np.add.at(sums, (a, b), np.where(either, apart, 0).sum(axis=3))
        np.add.at(met, (a, b), either.sum(axis=3))
    return tuple(x.swapaxes(1, 2).reshape(rows * LEAF, rows * LEAF) for x in (sums, met))


def _compare_tile(entries: pa.Table, sources: pa.Table) -> pa.Table:
    """The partial sums of every two sources of a tile that have a term in it."""
    sources = sources.sort_by("place")
    places, without, own = (sources.column(c).to_numpy() for c in ("place", "without", "own"))
    terms = entries.column("term").combine_chunks().dictionary_encode()
    shape = [-(-max(1, n) // LEAF) * LEAF for n in (len(places), len(terms.dictionary))]
    shares, filled = np.zeros(shape, np.int64), np.zeros(shape, bool)
    shares[:len(places)] = without[:, None]
    at = np.searchsorted(places, entries.column("place").to_numpy()), terms.indices.to_numpy()
    shares[at], filled[at] = entries.column("share").to_numpy(), True
    sums, met = tile_distances(shares, filled)
    a, b = np.nonzero(np.triu(met, 1)[:len(places), :len(places)])
    if len(sources):  # a tile of two blocks of sources compares only one with the other
        low, high = (sources.column(c)[0].as_py() for c in ("low", "high"))
        across = (own[a] == low) & (own[b] == high)
        a, b = a[across], b[across]
    names = pa.array([entries.column("lang")[0].as_py() if len(entries) else ""] * len(a), pa.string())
    return pa.table({"lang": names, "a": places[a], "b": places[b], "apart": sums[a, b], "met": met[a, b]})


# ---------------------------------------------------------------- the report

def _tiled(rows: DataFrame, block: Column) -> DataFrame:
    """Each row once for every tile it belongs to: a block of terms and two blocks of sources."""
    own = F.floor(F.col("place") / TILE_SOURCES).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.floor((F.col("sources") - 1) / TILE_SOURCES).cast("int")))
    return rows.withColumn("block", block).select("*", own.alias("own"), other.alias("other")).select(
        "*", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))


def audit_sources(docs: DataFrame, text_column: str = "text", lang_column: str = "lang", source_column: str = "source",
                  least_documents: int = LEAST_DOCUMENTS, listed_terms: int = LISTED_TERMS) -> DataFrame:
    """Distances between the sources of each language, and the terms that each source uses more than others.

    Columns: ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``.
    In part ``pair`` the items are the language's other sources, with their
    distance; in part ``term``, the ``listed_terms`` terms whose share exceeds
    the language's most, with the excess.
    """
    chosen = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(name) for name, c in
                           (("lang", lang_column), ("source", source_column), ("text", text_column))])
    of_term = Window.partitionBy("lang", "term")
    counts = (term_counts(chosen).repartition("lang", "term").groupBy("lang", "term", "source")
              .agg(F.sum("n").alias("n"), F.sum("documents").alias("documents")))
    kept = materialize(counts.select(
        "lang", "term", "source", "n", F.sum("n").over(of_term).alias("lang_n"),
        F.sum("documents").over(of_term).alias("held"), (F.min("source").over(of_term) == F.col("source")).alias("first"))
        .where(F.col("held") >= least_documents))

    langs = kept.groupBy("lang").agg(F.count_if("first").alias("terms"), F.sum("n").alias("lang_total"))
    totals = kept.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    by_name = Window.partitionBy("lang").orderBy("source")
    none = F.lit(0).cast("bigint")
    sources = (chosen.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(langs, "lang", "left")
               .select("lang", "source", *[F.coalesce(c, none).alias(c) for c in ("total", "terms", "lang_total")],
                       (F.row_number().over(by_name) - 1).cast("bigint").alias("place"),
                       F.count(F.lit(1)).over(Window.partitionBy("lang")).alias("sources")))
    sources = materialize(sources.withColumn("without", share(none, F.col("total"), F.col("terms"))))

    rated = kept.join(broadcast_small(sources), ["lang", "source"]).select(
        "*", share(F.col("n"), F.col("total"), F.col("terms")).alias("share"),
        share(F.col("lang_n"), F.col("lang_total"), F.col("terms")).alias("usual"))
    blocks = F.ceil(F.col("terms") / TILE_TERMS).cast("int")
    entries = _tiled(rated, F.pmod(F.hash("term"), blocks))
    rows = _tiled(sources.where("terms > 0").withColumn("n_blocks", blocks),
                  F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1)))
    tile = ("lang", "block", "low", "high")
    met = (entries.select(*tile, "place", "term", "share").groupBy(*tile)
           .cogroup(rows.select(*[F.col(c).alias(c) for c in (*tile, "place", "own", "without")]).groupBy(*tile))
           .applyInArrow(_compare_tile, "lang string, a bigint, b bigint, apart bigint, met bigint")
           .groupBy("lang", "a", "b").agg(F.sum("apart").alias("apart"), F.sum("met").alias("met")))

    other = sources.select("lang", F.col("source").alias("item"), F.col("place").alias("other_place"),
                           F.col("without").alias("other_without"))
    pairs = (sources.join(other, "lang").where("place != other_place")
             .withColumn("a", F.least("place", "other_place")).withColumn("b", F.greatest("place", "other_place"))
             .join(met, ["lang", "a", "b"], "left"))
    neither = (F.col("terms") - F.coalesce("met", none)) * F.abs(F.col("without") - F.col("other_without"))
    distances = pairs.select("lang", "source", F.lit("pair").alias("part"), "item",
                             F.coalesce(F.coalesce("apart", none) + neither, none).alias("value"))
    own_terms = rated.where("share > usual").select("lang", "source", F.lit("term").alias("part"),
                                                    F.col("term").alias("item"), (F.col("share") - F.col("usual")).alias("value"))
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    ranked = [df.withColumn("rank", F.row_number().over(order)) for df in (distances, own_terms)]
    return ranked[0].unionByName(ranked[1].where(F.col("rank") <= listed_terms))
