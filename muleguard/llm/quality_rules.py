"""Quality rules whose cutoffs follow the data.

Each text is measured once. The distribution of every measure is kept as a
histogram of fixed bins per language and source: such sketches merge by adding
counts, so the sketch of a language is the sum of those of its sources. Each
source also gets its language's sketch, with the weight of a fixed number of
documents: it decides where the source has few documents, and fades as they grow
in number. A document is rejected when a measure lies far above what is usual
among the documents of its language and source. Everything is DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from muleguard.llm.tables import fresh_name, read_table, stored

WORD_BREAK = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"

#: Least distance above the median at which a share counts as unusual.
SLACK = {"symbols": 0.04, "marks": 0.04, "capitals": 0.25, "dup_lines": 0.5, "repeats": 0.3}
#: A cutoff is this many times as far above the median as the upper quartile is.
SPREAD = 6.0
#: Greatest distance above the median, for where poor texts are so many that the upper quartile is one of them.
FARTHEST = {"symbols": 0.1, "marks": 0.1, "capitals": 0.4, "dup_lines": 0.7, "repeats": 0.45}
BINS = 200
#: The sketch of a language counts as much as this many documents of each of its sources.
PRIOR = 100
#: Parts that the documents of one language and source are dealt to when they meet their cutoffs.
PARTS = 32


def measure_texts(df: DataFrame, text: str = "text", into: str = "measures") -> DataFrame:
    """Adds a struct of counts of each whole text (null: empty) as column ``into``."""
    words, marks, hashes, grams, order = (
        fresh_name(df, n) for n in ("words_in_order", "marks_in_order", "hashes_in_order", "grams_in_order", "grams_sorted"))
    body = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(body, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    count_of = lambda kind: F.length(F.regexp_replace(marks, f"[^{kind}]", "")).cast("long")
    # With one blank between words the split needs no pattern, which is several times faster.
    df = df.withColumn(words, F.array_remove(F.split(F.regexp_replace(body, WORD_BREAK, " "), " "), ""))
    df = df.withColumn(marks, F.regexp_replace(body, f"[^{SYMBOLS}!?A-Z]+", ""))
    df = df.withColumn(hashes, F.transform(words, lambda w: F.xxhash64(w)))
    # Three-word windows as hashes; where one occurs twice, sorting brings its places together.
    df = df.withColumn(grams, F.expr(f"""
        zip_with(zip_with(slice({hashes}, 1, greatest(size({hashes}) - 2, 0)), slice({hashes}, 2, greatest(size({hashes}) - 2, 0)),
            (a, b) -> xxhash64(a, b)), slice({hashes}, 3, greatest(size({hashes}) - 2, 0)), (a, b) -> xxhash64(a, b))"""))
    df = df.withColumn(order, F.expr(f"""
        CASE WHEN size(array_distinct({grams})) < size({grams})
             THEN sort_array(transform({grams}, (g, i) -> struct(g AS g, i AS i))) END"""))
    repeats = F.expr(f"""
        coalesce(size(array_distinct(flatten(transform(
            filter({order}, (x, i) -> coalesce(get({order}, i - 1).g = x.g, false)
                                   OR coalesce(get({order}, i + 1).g = x.g, false)),
            x -> array(x.i, x.i + 1, x.i + 2))))), 0)""")
    repeats = F.when(F.col(order).isNull(), 0).otherwise(repeats)
    return df.withColumn(into, F.struct(
        F.size(words).cast("long").alias("n_words"),
        F.length(F.regexp_replace(body, WORD_BREAK, "")).cast("long").alias("word_chars"),
        count_of(SYMBOLS).alias("n_symbols"), count_of("!?").alias("n_marks"), count_of("A-Z").alias("n_capitals"),
        F.size(lines).cast("long").alias("n_lines"),
        (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
        repeats.cast("long").alias("n_repeat_words"),
    )).drop(words, marks, hashes, grams, order)


def _shares(m: str) -> dict[str, Column]:
    """Each measure as a share from 0 to 1."""
    part = lambda a, b: F.coalesce(F.try_divide(F.col(f"{m}.{a}"), F.col(f"{m}.{b}")), F.lit(0.0))
    return {"symbols": part("n_symbols", "word_chars"), "marks": part("n_marks", "word_chars"),
            "capitals": part("n_capitals", "word_chars"), "dup_lines": part("n_dup_lines", "n_lines"),
            "repeats": part("n_repeat_words", "n_words")}


def base_failed(m: str = "measures") -> Column:
    """Too short to judge, or more than half of it is repeated word windows."""
    return (F.col(f"{m}.n_words") < 50) | (100 * F.col(f"{m}.n_repeat_words") > 50 * F.col(f"{m}.n_words"))


def _group_keys(lang: str, source: str) -> list[Column]:
    """Null is a group of its own."""
    return [F.to_json(F.struct(F.col(lang).alias("v"))).alias("lang_key"),
            F.to_json(F.struct(F.col(source).alias("v"))).alias("source_key")]


def sketch_measures(measured: DataFrame, m: str, lang: str, source: str) -> DataFrame:
    """Quantile sketches: documents per language, source, measure and bin."""
    each = F.explode(F.array(*[
        F.struct(F.lit(k).alias("measure"), F.floor(v * BINS).cast("int").alias("bin"))
        for k, v in _shares(m).items()]))
    return (measured.where(~base_failed(m)).select(*_group_keys(lang, source), each.alias("x"))
            .groupBy("lang_key", "source_key", "x.measure", "x.bin").agg(F.count("*").alias("n")))


def blend_sketches(sketches: DataFrame) -> DataFrame:
    """The sketch of each source with that of its language, in thousandths of a document."""
    language = sketches.groupBy("lang_key", "measure", "bin").agg(F.sum("n").alias("n"))
    share = F.col("n") / F.sum("n").over(Window.partitionBy("lang_key", "measure"))
    language = language.withColumn("n", F.round(1000 * PRIOR * share).cast("long"))
    prior = sketches.select("lang_key", "source_key").distinct().join(language, "lang_key")
    return sketches.withColumn("n", 1000 * F.col("n")).unionByName(prior)


def cutoffs(sketches: DataFrame) -> DataFrame:
    """The cutoff of each measure, as one map per language and source."""
    keys = ("lang_key", "source_key")
    merged = sketches.groupBy(*keys, "measure", "bin").agg(F.sum("n").alias("n"))
    group = Window.partitionBy(*keys, "measure")
    ranked = merged.withColumns({"upto": F.sum("n").over(group.orderBy("bin")), "all": F.sum("n").over(group)})
    at = lambda q: F.min(F.when(F.col("upto") >= q * F.col("all"), F.col("bin"))) / F.lit(float(BINS))
    found = ranked.groupBy(*keys, "measure").agg(at(0.5).alias("middle"), at(0.75).alias("upper"))
    of_measure = lambda known: F.create_map(*[F.lit(x) for kv in known.items() for x in kv])[F.col("measure")]
    limit = F.col("middle") + F.least(
        of_measure(FARTHEST), F.greatest(of_measure(SLACK), SPREAD * (F.col("upper") - F.col("middle"))))
    return found.groupBy(*keys).agg(
        F.map_from_entries(F.collect_list(F.struct("measure", limit))).alias("limits"))


def judge(measured: DataFrame, m: str = "measures", lang: str = "lang", source: str = "source",
          into: str = "kept") -> DataFrame:
    """Adds the verdict as boolean column ``into``; ``measured`` should be a stored table,
    since it is read once for the cutoffs and once for the verdicts."""
    sketches = stored(sketch_measures(measured, m, lang, source), "quality-sketches")
    lk, sk, part, lim = (fresh_name(measured, n) for n in ("lang_key", "source_key", "part", "limits"))
    table = cutoffs(blend_sketches(sketches)).select(
        F.col("lang_key").alias(lk), F.col("source_key").alias(sk), F.col("limits").alias(lim),
        F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))).alias(part))
    keys = _group_keys(lang, source)
    # A source may hold most documents: its rows are dealt out in turn.
    dealt = measured.withColumns({lk: keys[0], sk: keys[1], part: (F.monotonically_increasing_id() % PARTS).cast("int")})
    joined = dealt.join(table, [lk, sk, part], "left")
    usual = F.lit(True)
    for k, v in _shares(m).items():
        usual = usual & F.coalesce(v <= F.col(lim)[k], F.lit(True))
    return joined.withColumn(into, ~base_failed(m) & usual).select(*measured.columns, into)


def quality_filter(docs: DataFrame) -> DataFrame:
    """The documents that pass, with their own columns and no others.

    Null or empty texts have no words and are rejected; repeated rows are
    judged alike; a null language or source forms a group of its own; an empty
    table gives an empty result.
    """
    m = fresh_name(docs, "measures")
    measured = stored(measure_texts(docs, into=m), "quality-measured")
    kept = fresh_name(measured, "kept")
    return judge(measured, m, into=kept).where(F.col(kept)).select(*docs.columns)


def quality_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts and verdict of every document of the table ``documents``."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text", "lang", "source")
    measured = stored(measure_texts(docs).drop("text"), "quality-measured")
    m = [F.col(f"measures.{c}") for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")]
    return judge(measured).select("doc_id", *m, base_failed().alias("base_failed"), "kept")
