"""Passages that repeat across documents, found by winnowing, wherever they begin and end.

A stretch of words repeats if the same words stand earlier, whatever the lines and spaces around
them. Looking up every stretch of a corpus would shuffle a row per word. Winnowing needs far fewer:
of the short runs of words inside a stretch, the one with the smallest hash is its fingerprint.
Neighbouring stretches mostly share theirs, and equal stretches always have equal ones, so only
fingerprints that occur more than once matter.

A match is extended both ways as far as a fingerprint stands for: a second hash covers all words of
its stretches. Where that is equal too, one row settles them all. Only where copies begin, end or differ
are stretches looked up one by one. Each is compared with its own first occurrence, so no other
document that shares a part can hide it.

All of it is Spark's own functions: a text's words stay one array, and its fingerprints come from a few passes over it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.steps import stored
from tessera.sources.tables import read_table

#: Passages of so many words or more are deleted when they repeat.
LEAST_WORDS = 50
#: Equal stretches that occur more often are compared in parts of about so many rows first.
PART_ROWS = 1000
#: What orders equal stretches: the first of them stays.
PLACE = ("doc", "first", "version")
_SPACE = r"\x20\x09-\x0D"


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of ``value``, which is evaluated once however often it is used, also inside lambdas."""
    return F.get(F.transform(F.array(value), use), 0)


def _run_words(least_words: int) -> int:
    """The words that are hashed together; longer runs are hashed from these hashes."""
    return min(4, _mark_words(least_words))


def _with_runs(text: str, least_words: int, use: Callable[[Column], Column]) -> Column:
    """``use`` of the hashes of the next few words from every word of ``text`` on."""
    size = _run_words(least_words)
    words = F.split(F.btrim(text, F.lit(" \t\n\v\f\r")), f"[{_SPACE}]+")
    return _let(_let(words, lambda words: F.transform(
        words, lambda word, at: F.xxhash64(word, *[F.get(words, at + n) for n in range(1, size)]))), use)


def _covering(runs: Column, size: int, first: Column, last: Column, most: int) -> list[Column]:
    """Those of ``runs``, hashes of ``size`` words, that together cover the words from ``first`` on, up to the run at ``last``.

    These are ``most`` words at most.
    """
    return [F.get(runs, F.least(first + at, last)) for at in range(0, most, size)]


def _mark_words(least_words: int) -> int:
    """The words of a fingerprint."""
    return least_words // 8 + 2


def _least_in_windows(x: Column, width: int, done: int = 1) -> Column:
    """The smallest of each ``width`` values from every place of the array ``x`` on, where ``x`` has those of ``done``."""
    if done == width:
        return x
    steps = sorted({min(done * n, width - done) for n in (1, 2, 3)})
    wider = F.transform(x, lambda value, at: F.least(value, *[F.get(x, at + step) for step in steps]))
    return _let(wider, lambda y: _least_in_windows(y, width, done + steps[-1]))


def fingerprints(docs: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """The fingerprints of all stretches of ``least_words`` words, 5 at least, in documents (doc, version, content).

    A row per fingerprint: ``mark``, its hash, ``first`` and ``last``, the words at which its stretches begin, and
    ``region``, a hash of all words of these stretches. Every stretch has exactly one.
    """
    length, size = _mark_words(least_words), _run_words(least_words)
    width = least_words - length + 1
    place = lambda ranked: ranked.bitwiseAND(F.lit(0xFFFFFFFF))

    def rows(runs: Column, chosen: Column) -> Column:
        """``chosen`` has the smallest rank of each window once, in order."""

        def begin(n: Column) -> Column:
            """The first stretch of a fingerprint: a smaller rank has come into the window, or the one before has left it."""
            own, before = F.get(chosen, n), F.get(chosen, n - 1)
            return F.when(n == 0, F.lit(0)).when(own < before, place(own) - (width - 1)).otherwise(place(before) + 1).cast("int")

        def row(ranked: Column, n: Column) -> Column:
            end = F.when(n + 1 < F.size(chosen), begin(n + 1)).otherwise(F.size(runs) - least_words + 1)
            known = F.struct(place(ranked).cast("int").alias("at"), begin(n).alias("first"), (end - 1).alias("last"),
                             (end - 1 + least_words - size).alias("last_run"))
            return _let(known, lambda r: F.struct(
                F.xxhash64(*_covering(runs, size, r["at"], r["at"] + (length - size), length)).alias("mark"),
                F.hash(r["at"] - r["first"], r["last"] - r["first"], *_covering(
                    runs, size, r["first"], r["last_run"], least_words + width - 1)).alias("region"),
                r["first"].alias("first"), r["last"].alias("last")))

        return F.transform(chosen, row)

    def marks(runs: Column) -> Column:
        stretches = F.greatest(F.size(runs) - (least_words - 1), F.lit(0))
        # a hash above its place: the first of equal ones is the smallest
        ranks = F.transform(runs, lambda x, at: F.shiftleft(x, 32) + at)
        least = _let(ranks, lambda x: _least_in_windows(x, width))
        return _let(F.array_distinct(F.slice(least, F.lit(1), stretches)), lambda chosen: rows(runs, chosen))

    return docs.where("content is not null").select("doc", "version", F.inline(_with_runs("content", least_words, marks)))


def _stretches(docs: DataFrame, least_words: int) -> DataFrame:
    """A row with a hash in two parts, ``mark`` and ``region``, for each stretch of the ``spans`` of documents.

    ``part`` deals the documents with a frequent stretch out, and is null for others.
    """

    size = _run_words(least_words)

    def rows(runs: Column) -> Column:
        def row(at: Column, parts: Column) -> Column:
            hashes = _covering(runs, size, at, at + (least_words - size), least_words)
            return F.struct(F.xxhash64(*hashes).alias("mark"), F.hash(*hashes).alias("region"), at.alias("first"),
                            F.when(parts > 1, F.pmod(F.hash("doc", "version"), parts)).alias("part"))

        return F.flatten(F.transform("spans", lambda s: F.transform(F.sequence(s["first"], s["last"]), lambda at: row(at, s["parts"]))))

    return docs.select("doc", "version", F.inline(_with_runs("content", least_words, rows)))


def _state(least_words: int) -> Column:
    """How a row relates to ``source``, the first place with the same words: it is that row itself
    ("first"), overlaps it ("overlaps") or repeats it ("repeats")."""
    same = F.col("doc").eqNullSafe(F.col("source.doc")) & (F.col("version") == F.col("source.version"))
    ahead = F.col("first") - F.col("source.first")
    return F.when(F.col("source").isNull() | (same & (ahead == 0)), "first").when(same & (ahead < least_words), "overlaps").otherwise("repeats")


def _repeats_in(stretches: DataFrame, least_words: int, *keys: str) -> DataFrame:
    """``stretches`` with their ``state`` among those of equal ``keys``."""
    earlier = Window.partitionBy(*keys).orderBy(*PLACE).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    columns = ("doc", "version", "first", "mark", "region", "part")
    return stretches.withColumn("source", F.first(F.struct(*PLACE)).over(earlier)).select(*columns, _state(least_words).alias("state"))


def _repeated_regions(docs: DataFrame, least_words: int) -> DataFrame:
    """The fingerprints that occur more than once, with ``state`` and whether their regions are ``varied``.

    What is known of a fingerprint or region is combined before it is shuffled, and written, so that Spark
    can split a frequent one when it joins them.
    """
    marks = stored(fingerprints(docs, least_words), "fingerprints")
    shared = marks.groupBy("mark").agg(F.count("*").alias("n"), (F.min("region") != F.max("region")).alias("varied")).where("n > 1")
    shared = shared.select("mark", "varied", F.ceil(F.col("n") / PART_ROWS).cast("int").alias("parts"))
    found = stored(marks.join(stored(shared, "shared-fingerprints"), "mark"), "repeated-fingerprints")
    sources = found.groupBy("mark", "region").agg(F.min(F.struct(*PLACE)).alias("source"), F.count("*").alias("n")).where("n > 1").drop("n")
    return stored(found.join(stored(sources, "sources"), ["mark", "region"], "left").withColumn("state", _state(least_words)).drop("source"), "regions")


def _joined(docs: DataFrame, found: DataFrame, how: str) -> DataFrame:
    """``docs`` with what was ``found`` for each doc and version; a null ``doc`` is a document as well."""
    other = found.withColumnsRenamed({"doc": "_doc", "version": "_version"})
    return docs.join(other, F.col("doc").eqNullSafe(F.col("_doc")) & (F.col("version") == F.col("_version")), how).drop("_doc", "_version")


def repeated_passages(docs: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """Passages of documents (doc, version, content) that repeat earlier ones: doc, version and
    ``removed``, an array of ``first_word`` and ``last_word``, counted from 0.

    Earlier is a smaller ``doc`` or a word further up. A stretch that overlaps its own first
    occurrence stays, so one round of a text that goes in circles is left. Other columns of ``docs`` are read
    along, so that Spark can use one shuffle of the texts here and where the passages are joined to ``docs``.
    """
    regions = _repeated_regions(docs, least_words)

    # Whole regions that repeat an earlier one are settled. The first of each may still hold stretches
    # that stand earlier in other surroundings.
    unsettled = regions.where("varied and state != 'repeats'")
    asked = stored(unsettled.groupBy("doc", "version").agg(F.collect_set(F.struct("first", "last", "parts")).alias("spans")), "spans")
    single = _repeats_in(_stretches(_joined(docs, asked, "inner"), least_words), least_words, "mark", "region", "part")
    # what is not a repeat in its own part may still be one of another part
    single = stored(single.where("part is not null or state = 'repeats'"), "stretches")
    across = _repeats_in(single.where("state != 'repeats'"), least_words, "mark", "region")
    single = single.where("state = 'repeats'").union(across.where("state = 'repeats'"))

    # stretches that overlap or touch are one passage
    columns = ["doc", "version", "first", "last"]
    later = regions.where("state = 'repeats'").select(columns).union(single.withColumn("last", F.col("first")).select(columns))
    gap = lambda a, b: F.coalesce(b["first"] - a["last"] > least_words, F.lit(True))
    begins = F.filter("spans", lambda x, n: gap(F.get("spans", n - 1), x))
    ends = F.filter("spans", lambda x, n: gap(x, F.get("spans", n + 1)))
    return (
        later.groupBy("doc", "version").agg(F.sort_array(F.collect_set(F.struct("first", "last"))).alias("spans"))
        .select("doc", "version", F.zip_with(begins, ends, lambda a, b: F.struct(
            a["first"].alias("first_word"), (b["last"] + (least_words - 1)).alias("last_word"))).alias("removed"))
    )


def _remaining(text: str, words: str, removed: str) -> Column:
    """``text`` without its ``removed`` passages; ``words`` are its words with the space after each.

    Lines of which nothing is left go with their line break, all others keep theirs.
    """
    has_break = lambda x: F.contains(x, F.lit("\n"))
    from_line_start = lambda p: (p["first_word"] == 0) | has_break(F.get(words, p["first_word"] - 1))

    def before(p: Column, n: Column) -> Column:
        """What stands between the passage before ``p`` and ``p``, and the line breaks after ``p``."""
        begin = F.coalesce(F.get(removed, n - 1)["last_word"], F.lit(-1)) + 1
        after = F.get(words, p["last_word"])
        breaks = F.when(has_break(after), F.substr(after, F.locate("\n", after) + from_line_start(p).cast("int"))).otherwise("")
        return F.concat(F.array_join(F.slice(words, begin + 1, p["first_word"] - begin), ""), breaks)

    last = F.element_at(removed, -1)
    rest = F.concat(F.regexp_extract(text, f"^[{_SPACE}]*", 0), F.array_join(F.transform(removed, before), ""),
                    F.array_join(F.slice(words, last["last_word"] + 2, F.size(words)), ""))
    whole_end = (last["last_word"] == F.size(words) - 1) & from_line_start(last) & ~has_break(F.element_at(words, -1))
    return F.when(whole_end, F.regexp_replace(rest, r"\n[^\n]*\z", "")).otherwise(rest)


def without_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least_words: int = LEAST_WORDS) -> DataFrame:
    """``docs`` without later repeats of passages of at least ``least_words`` words.

    All columns stay, ``text_col`` with the remaining words; ``removed`` is added with the numbers
    of the first and last word of each deleted passage, null where nothing repeats. Null and empty
    texts stay as they are. Rows that repeat an id with the same text are one document and lose the
    same words.
    """
    rows = docs.drop("removed")
    # new names throughout: Spark shares the shuffle of two branches only if both rename the same columns
    texts = rows.select(F.col(id_col).alias("doc"), F.hash(text_col).alias("version"), F.col(text_col).alias("content"),
                        F.struct(*[c for c in rows.columns if c != text_col]).alias("others"))
    words = F.when(F.col("removed").isNotNull(), F.regexp_extract_all("content", F.lit(f"[^{_SPACE}]+[{_SPACE}]*"), F.lit(0)))
    rest = F.when(F.col("removed").isNull(), F.col("content")).otherwise(_remaining("content", "words", "removed"))
    return (
        _joined(texts, repeated_passages(texts, least_words), "left").withColumn("words", words)
        .select(*[rest.alias(c) if c == text_col else F.col("others")[c].alias(c) for c in rows.columns], "removed")
    )


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's text without the passages that an earlier document or line already has."""
    return without_repeats(read_table(spark, data_dir, "documents").select("doc_id", "text"))
