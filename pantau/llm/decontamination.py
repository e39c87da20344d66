"""Finds benchmark questions in documents, re-parameterised copies included.

Numbers, names and units are replaced by typed placeholders, so that a question
asked again with other values keeps its template. Windows of five template words
are hashed, once more with their names kept for text in capitals, and joined with those of
the benchmark; a document that holds at least
80 % of an item's windows is a candidate. The placeholders of the item's best occurrence
are then compared with the item's: the same value in the item must stand for the same
value in the document. Items under five words are found where all their words stand
together as written.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pantau.llm.common import read_table
from pantau.llm.html_text import STOP_WORDS

WINDOW = 5
SIMILARITY = 0.8
#: Benchmark windows up to which their table is broadcast (about 32 MB); above, both are shuffled.
BROADCAST_WINDOWS = 1_000_000
NAME, NUMBER, UNIT = "\ue000", "\ue001", "\ue002"
UNITS = """
mm cm dm m km in ft yd mi mg g kg t lb oz ml cl l gal s sec min h hr hrs ms kb mb gb tb w kw kwh v
hz khz mhz ghz pa bar psi j kj cal kcal mph kmh usd eur gbp dollars euros pounds cents percent
meters metres kilometers kilometres miles feet inches grams kilograms liters litres seconds minutes
hours days weeks months years degrees
""".split()
#: Words that are no names at the start of a sentence; "Will" can be one.
COMMON_WORDS = sorted(STOP_WORDS - {"will"} | set("""
after before did do does each every had how i if let many much now some then these those where
while who whom whose why
combien comment cuando cuál cuánto cuántos cómo dónde où pourquoi quand quel quelle qui quién qué
quoi wann warum was welche welcher welches wenn wer wie wieviel wo
""".split()))
#: A capitalised word, except common ones where no word, comma or semicolon stands before.
CAPITALISED = (r"(?<!\S)[^\p{L}\p{M}\p{N}\s]*+(?=\p{Lu})(?:(?<=[\p{L}\p{N},;]\s)|"
               rf"(?!(?iu:{'|'.join(COMMON_WORDS)})(?![\p{{L}}\p{{M}}\p{{N}}])))")


def template_words(text: Column) -> tuple[Column, Column, Column]:
    """Word arrays of equal length: as written, with names kept, and with all placeholders.

    Words are in lower case, punctuation is left out. A name is a capitalised word;
    at the start of a sentence, common words are none.
    """
    named = F.regexp_replace(F.coalesce(text, F.lit("")), CAPITALISED, NAME)
    marked = F.trim(F.regexp_replace(F.lower(F.regexp_replace(
        named, rf"[^\p{{L}}\p{{M}}\p{{N}}\s{NAME}]+", "")), r"\s+", " "))
    values = F.regexp_replace(marked, r"(?<![^ ])\p{N}[^ ]*", NUMBER)
    values = F.regexp_replace(values, rf"(?<={NUMBER} ){NAME}?(?:{'|'.join(UNITS)})(?![^ ])", UNIT)
    template = F.regexp_replace(values, rf"{NAME}[^ ]*", NAME)
    return tuple(F.split(words, " ", -1) for words in (
        F.replace(marked, F.lit(NAME), F.lit("")), F.replace(values, F.lit(NAME), F.lit("")),
        template))


def _is_placeholder(word: Column) -> Column:
    return word.isin(NAME, NUMBER, UNIT)


def _starts(words: str) -> Column:
    """The words of array ``words`` at which a whole window starts."""
    return F.slice(words, 1, F.greatest(F.size(words) - WINDOW + 1, F.lit(0)))


def _hash(words: str, word: Column, i: Column) -> Column:
    return F.xxhash64(word, *[F.get(words, i + k) for k in range(1, WINDOW)])


def _split(rows: DataFrame, key: str) -> DataFrame:
    plain, kept, template = template_words(F.col("text"))
    return rows.select(key, plain.alias("plain"), kept.alias("kept"), template.alias("words"))


def _hashes(words: str) -> Column:
    return F.transform(_starts(words), lambda w, i: _hash(words, w, i))


def _item_words(benchmark: DataFrame) -> DataFrame:
    """Words of the items. Names are kept where most words would be one.

    This is so in upper-case text, which would otherwise equal any other.
    """
    names = F.size(F.filter("words", lambda w: w == NAME))
    return _split(benchmark, "item_id").withColumn(
        "words", F.when(2 * names > F.size("words"), F.col("kept")).otherwise(F.col("words")))


def document_hashes(docs: DataFrame) -> DataFrame:
    """``doc_id`` and every distinct ``hash`` of a window, with names replaced or kept."""
    return _split(docs, "doc_id").select("doc_id", F.explode(
        F.array_union(_hashes("words"), _hashes("kept"))).alias("hash"))


def item_hashes(benchmark: DataFrame) -> DataFrame:
    """``item_id``, ``window`` and each ``hash`` by which it is found. Short texts have none."""
    pairs = F.arrays_zip(_hashes("kept").alias("window"), _hashes("words").alias("template"))
    return (_item_words(benchmark).select("item_id", F.explode(pairs).alias("w"))
            .select("item_id", "w.window", F.explode(F.array("w.window", "w.template"))
                    .alias("hash")).distinct())


def template_slots(split: DataFrame, key: str) -> DataFrame:
    """All windows: ``key``, their place ``at``, ``hash``, ``values`` and ``filled``.

    A window whose names can be replaced or kept comes once for each ``hash``. ``values``
    are the words as written; ``filled`` tells which stand in a placeholder, and
    ``wordless`` texts that consist of placeholders only.
    """
    windows = F.transform(_starts("words"), lambda w, i: F.struct(
        i.alias("at"), F.array_distinct(F.array(
            _hash("words", w, i), _hash("kept", F.get("kept", i), i))).alias("hashes"),
        F.slice("plain", i + 1, WINDOW).alias("values"),
        F.slice("holes", i + 1, WINDOW).alias("filled")))
    return (split.withColumn("holes", F.transform("words", _is_placeholder))
            .select(key, F.forall("holes", lambda hole: hole).alias("wordless"),
                    F.explode(windows).alias("w"))
            .select(key, "wordless", "w.at", "w.values", "w.filled",
                    F.explode("w.hashes").alias("hash")))


def _consistency(hits: DataFrame, *place: str) -> DataFrame:
    """Share of placeholders filled as elsewhere in the same ``place``; NULL without any.

    The values of a text without words are all it has, so they must be the same.
    """
    slots = F.filter(F.arrays_zip("asked", "given", "filled"), lambda slot: slot["filled"])
    filled = (hits.select(*place, "wordless", F.explode(slots).alias("slot"))
              .groupBy(*place, "wordless", "slot.asked", "slot.given").agg(F.count("*").alias("n")))
    fits = ~F.col("wordless") | (F.col("asked") == F.col("given"))
    return (filled.groupBy(*place, "asked")
            .agg(F.max(F.when(fits, F.col("n")).otherwise(0)).alias("usual"),
                 F.sum("n").alias("all"))
            .groupBy(*place).agg((F.sum("usual") / F.sum("all")).alias("consistency")))


def best_occurrence(hits: DataFrame) -> DataFrame:
    """One hit per window of the item, of all equal windows in the document.

    In a copy, windows lie as far from each other as in the item, so the document's place
    less the item's (``shift``) is the same. The shift with the most windows among those
    filled consistently is the copy's; where words were put in or left out, the nearest
    hit counts.
    """
    pair = ["doc_id", "item_id"]
    shifts = (hits.groupBy(*pair, "shift").agg(F.count_distinct("at").alias("n"))
              .join(_consistency(hits, *pair, "shift"), [*pair, "shift"], "left"))
    fits = F.coalesce(F.col("consistency"), F.lit(1.0)) >= SIMILARITY
    main = shifts.groupBy(*pair).agg(
        F.max(F.struct(fits.alias("fits"), "n", "shift"))["shift"].alias("main"))
    columns = ["shift", "asked", "given", "filled", "wordless"]
    nearest = F.min_by(F.struct(*columns), F.struct(F.abs(F.col("shift") - F.col("main")), "shift"))
    return (hits.join(main, pair).groupBy(*pair, "at").agg(nearest.alias("hit"))
            .select(*pair, "at", "hit.*"))


def _phrases(words: str, n: int) -> Column:
    """Every run of ``n`` words of array ``words``, joined by spaces."""
    starts = F.slice(words, 1, F.greatest(F.size(words) - n + 1, F.lit(0)))
    return F.transform(starts, lambda w, i: F.array_join(F.slice(words, i + 1, n), " "))


def short_items_found(docs: DataFrame, benchmark: DataFrame) -> DataFrame | None:
    """Pairs of ``doc_id`` and ``item_id`` for items of one to four words.

    Their words must follow each other in the document, in any case and punctuation.
    None if there are no such items, so that documents are not read in vain. Texts without
    words are never found.
    """
    def plain(rows: DataFrame, key: str) -> DataFrame:
        return rows.select(key, template_words(F.col("text"))[0].alias("words"))

    items = (plain(benchmark.where("item_id IS NOT NULL"), "item_id")
             .where((F.size("words") < WINDOW) & (F.get("words", F.lit(0)) != ""))
             .select("item_id", F.size("words").alias("n"), F.array_join("words", " ")
                     .alias("phrase")).distinct())
    sizes = {n: count for n, count in items.groupBy("n").count().collect()}
    if not sizes:
        return None
    phrases = F.flatten(F.array(*[_phrases("words", n) for n in sorted(sizes)]))
    known = F.broadcast(items) if sum(sizes.values()) <= BROADCAST_WINDOWS else items
    return (plain(docs.where("doc_id IS NOT NULL"), "doc_id")
            .select("doc_id", F.explode(F.array_distinct(phrases)).alias("phrase"))
            .join(known, "phrase").select("doc_id", "item_id").distinct())


def leaked_items(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Pairs of documents and benchmark items that they hold.

    ``docs`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and ``text``.
    Returns ``doc_id``, ``item_id``, ``similarity`` (share of the item's distinct
    windows found in the document) and ``consistency`` (share of placeholders filled
    as elsewhere in the item's best occurrence; 1 without placeholders). Both are 1 for
    items under five words, which have no window and must stand in the document as a whole.
    Rows with a NULL id are left out.
    """
    items = item_hashes(benchmark.where("item_id IS NOT NULL")).checkpoint()
    small = items.count() <= BROADCAST_WINDOWS
    sizes = items.groupBy("item_id").agg(F.count_distinct("window").alias("windows"))
    known = F.broadcast(items) if small else items
    found = (document_hashes(docs.where("doc_id IS NOT NULL")).join(known, "hash")
             .groupBy("doc_id", "item_id").agg(F.count_distinct("window").alias("shared")))
    candidates = (found.join(sizes, "item_id")
                  .select("doc_id", "item_id", (F.col("shared") / F.col("windows"))
                          .alias("similarity"))
                  .where(F.col("similarity") >= SIMILARITY).checkpoint())

    asked = template_slots(
        _item_words(benchmark.join(candidates, "item_id", "left_semi")), "item_id")
    given = template_slots(
        _split(docs.join(candidates, "doc_id", "left_semi"), "doc_id"), "doc_id").select(
        "doc_id", "hash", F.col("at").alias("place"), F.col("values").alias("given"))
    hits = (candidates.join(asked.withColumnRenamed("values", "asked"), "item_id")
            .join(given, ["doc_id", "hash"])
            .select("doc_id", "item_id", "at", (F.col("place") - F.col("at")).alias("shift"),
                    "asked", "given", "filled", "wordless")
            .dropDuplicates(["doc_id", "item_id", "at", "shift"]).checkpoint())
    consistent = _consistency(best_occurrence(hits), "doc_id", "item_id")
    leaks = (candidates.join(consistent, ["doc_id", "item_id"], "left")
             .select("doc_id", "item_id", "similarity",
                     F.coalesce("consistency", F.lit(1.0)).alias("consistency"))
             .where(F.col("consistency") >= SIMILARITY))
    short = short_items_found(docs, benchmark)
    return leaks if short is None else leaks.union(
        short.select("doc_id", "item_id", F.lit(1.0), F.lit(1.0)))


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of documents and benchmark items found in them."""
    return leaked_items(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Rows of ``docs``, with all columns, that hold no benchmark item.

    Rows are told apart by id and text, so those with a NULL id are judged as well.
    """
    key = F.xxhash64("doc_id", "text")
    leaks = (leaked_items(docs.select(key.alias("doc_id"), "text"), benchmark)
             .select(F.col("doc_id").alias("leaked_key")).distinct())
    return docs.join(leaks, key == leaks["leaked_key"], "left_anti").select(*docs.columns)
