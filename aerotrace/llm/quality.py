"""Quality rules with limits that adapt to each language and source.

Fixed cutoffs reject whole sources whose texts are merely different (tables, code, verse).
Here every (language, source) gets its own limits, read from quantile sketches of its
documents. Sketches merge, so a small source borrows those of its whole language, or of all
documents, without another pass over the texts.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerotrace.llm.words import plain_words
from aerotrace.sources.storage import WorkTables

#: Measures held against adaptive limits, each with the least distance from the median that
#: counts as odd, however alike the documents of a source are.
LIMITED = {"symbol_share": 0.05, "repeat_share": 0.35, "dup_line_share": 0.4, "word_length": 4.0}


def _repeated_words(windows: Column) -> Column:
    """Words inside three-word windows that occur twice or more. ``windows`` holds the hash and
    the place of each window, sorted."""

    def same(a, b):
        return F.when(a["hash"] == b["hash"], F.array(a["place"], b["place"]))

    twice = F.filter(F.zip_with(windows, F.slice(windows, 2, F.size(windows)), same), lambda x: x.isNotNull())
    places = F.sort_array(F.array_distinct(F.flatten(twice)))
    start = F.struct(F.lit(-3).cast("long").alias("last"), F.lit(0).cast("long").alias("n"))
    return F.aggregate(
        places, start, lambda a, p: F.struct(p.alias("last"), (a["n"] + F.least(F.lit(3), p - a["last"])).alias("n"))
    )["n"]


def measure(docs: DataFrame) -> DataFrame:
    """``docs`` with a struct column ``measures`` (one of that name is replaced).

    n_words, word_chars (code points in words), n_symbols (characters of ``#*$%&|<>``),
    n_dup_lines (lines with a word that equal an earlier line), n_repeat_words (words in
    three-word windows that occur twice or more), and the shares of ``LIMITED``. A null or
    empty text has no words and zeros everywhere. Repeated windows are told apart by hashes
    of 64 bits.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    words = F.col("_words")
    windows = F.transform(
        F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0))),
        lambda w, i: F.struct(F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2)).alias("hash"), i.cast("long").alias("place")),
    )
    n, chars, m = F.col("measures.n_words"), F.col("measures.word_chars"), "measures."
    counted = (
        docs.drop("measures")
        .withColumn("_words", plain_words(F.col("text")))
        .withColumn("_windows", F.sort_array(windows))
        .withColumn("_lines", lines)
        .withColumn(
            "measures",
            F.struct(
                F.size(words).cast("long").alias("n_words"),
                F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
                F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
                (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
                _repeated_words(F.col("_windows")).alias("n_repeat_words"),
                F.size("_lines").cast("long").alias("n_lines"),
            ),
        )
        .drop("_words", "_windows", "_lines")
    )
    share = lambda part, whole: F.when(whole > 0, part / whole).otherwise(0.0)
    return counted.withColumn(
        "measures",
        F.struct(
            "measures.*",
            share(F.col(m + "n_symbols"), chars).alias("symbol_share"),
            share(F.col(m + "n_repeat_words"), n).alias("repeat_share"),
            share(F.col(m + "n_dup_lines"), F.col(m + "n_lines")).alias("dup_line_share"),
            share(chars, n).alias("word_length"),
        ),
    )


def adaptive_limits(measured: DataFrame, spread: float = 4.0, least_rows: int = 200) -> DataFrame:
    """Per (lang, source), null being a value of its own: the lowest and highest measure that
    is still ordinary, ``<name>_low`` and ``<name>_high``.

    A limit lies ``spread`` times the distance from median to lower or upper quartile away
    from the median. Groups of fewer than ``least_rows`` documents take the quantiles of
    their language, and languages of fewer those of all documents.
    """
    names = list(LIMITED)
    merged = [F.sum("n").alias("n"), *[F.kll_merge_agg_double(F.col(k)).alias(k) for k in names]]
    quartiles = F.struct(
        "n",
        *[F.array(*[F.kll_sketch_get_quantile_double(F.col(k), F.lit(q)) for q in (0.25, 0.5, 0.75)]).alias(k) for k in names],
    )
    groups = WorkTables(measured.sparkSession, "quality").write(
        measured.groupBy("lang", "source").agg(
            F.count(F.lit(1)).alias("n"), *[F.kll_sketch_agg_double(F.col(f"measures.{k}")).alias(k) for k in names]
        )
    )
    languages = groups.groupBy(F.col("lang").alias("_lang")).agg(*merged).select("_lang", quartiles.alias("language"))
    every = groups.agg(*merged).where("n > 0").select(quartiles.alias("all")).first()
    if every is None:
        every = [{k: [0.0] * 3 for k in names}]
    of_all = F.struct(F.lit(0).cast("long").alias("n"), *[F.array(*map(F.lit, every[0][k])).alias(k) for k in names])
    own, language = F.col("own"), F.col("language")
    found = (
        groups.select("lang", "source", quartiles.alias("own"))
        .join(languages, F.col("lang").eqNullSafe(F.col("_lang")))
        .withColumn(
            "chosen", F.when(own["n"] >= least_rows, own).when(language["n"] >= least_rows, language).otherwise(of_all)
        )
    )
    limits = []
    for k, floor in LIMITED.items():
        low, mid, high = (F.col(f"chosen.{k}")[i] for i in range(3))
        limits.append((mid - F.greatest(F.lit(floor), spread * (mid - low))).alias(f"{k}_low"))
        limits.append((mid + F.greatest(F.lit(floor), spread * (high - mid))).alias(f"{k}_high"))
    return found.select("lang", "source", *limits)


def judge(measured: DataFrame, limits: DataFrame, least_words: int = 50, most_repeated: int = 50) -> DataFrame:
    """``measured`` with ``base_failed`` (under ``least_words`` words, or over
    ``most_repeated`` percent of them repeated) and ``kept`` (neither that nor any measure
    beyond the limits of its language and source)."""
    bounds = limits.withColumnsRenamed({"lang": "_lang", "source": "_source"})
    n = F.col("measures.n_words")
    failed = (n < least_words) | (100 * F.col("measures.n_repeat_words") > most_repeated * n)
    ordinary = reduce(
        lambda a, b: a & b, [F.col(f"measures.{k}").between(F.col(f"{k}_low"), F.col(f"{k}_high")) for k in LIMITED]
    )
    return (
        measured.join(
            bounds, F.col("lang").eqNullSafe(F.col("_lang")) & F.col("source").eqNullSafe(F.col("_source")), "left"
        )
        .withColumn("base_failed", failed)
        .withColumn("kept", ~F.col("base_failed") & ordinary)
        .drop(*bounds.columns)
    )


def _judged(docs: DataFrame) -> DataFrame:
    """``docs`` (with lang and source) judged; the texts are measured once and not kept."""
    tables = WorkTables(docs.sparkSession, "quality")
    measured = tables.write(measure(docs).drop("text"))
    return judge(measured, tables.write(adaptive_limits(measured)))


def keep_good_documents(docs: DataFrame) -> DataFrame:
    """The documents that pass, with the columns of ``docs``, whatever their names. Every row
    is judged by itself, so repeated rows share a verdict; an empty table stays empty."""
    return _judged(docs.select(F.struct("*").alias("_row"), "text", "lang", "source")).where("kept").select("_row.*")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents are worth training on: measures and verdict of every document."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    marked = _judged(docs.select("doc_id", "text", "lang", "source"))
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return marked.select("doc_id", *[F.col(f"measures.{k}").alias(k) for k in names], "base_failed", "kept")
