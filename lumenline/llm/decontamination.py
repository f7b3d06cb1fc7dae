"""Find benchmark items in documents, re-parameterised ones included, by template canonicalisation.

Numbers, names and units are replaced by typed placeholders. Windows of the resulting templates are joined by
hash. Where an item's window appears in a document, the values that fill its placeholders must map
one to one from the item to the document; windows that hold a value which does not are no evidence, and
the others around it must make up a larger share of the item.
Items too short or too poor in plain words for such windows are looked for as they are, from their first word to their last.
All of it is Spark SQL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lumenline.llm.placing import looked_up
from lumenline.session import checkpoint_dir

_PUNCTUATION = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~\u00a1\u00ab\u00b7\u00bb\u00bf\u2013\u2014\u2018\u2019\u201c\u201d\u2026"
# Carried in front of words that look like names.
_MARK = "\x01"
# What stands for a number, a name and a unit in a template; other words stand as their hashes.
_NUMBER, _NAME, _UNIT = 1, 2, 3
UNITS = ("mm cm m km in ft yd mi mg g kg lb lbs oz ml l s sec min h hr hrs c f k w kw v hz khz mhz ghz "
         "inch inches foot feet yard yards mile miles meter meters metre metres kilometer kilometers gram grams kilogram kilograms pound pounds "
         "ounce ounces liter liters litre litres second seconds minute minutes hour hours day days week weeks month months year years "
         "degree degrees dollar dollars cent cents euro euros percent").split()


def _once(value: Column, of) -> Column:
    """``of(value)`` with the value computed once, however often a function inside reads it."""
    return F.element_at(F.transform(F.array(value), of), 1)


def _split(text: Column) -> Column:
    """Words between spaces and the control characters 9 to 13. Splitting at one plain character spares a regular expression."""
    for other in "\t\n\x0b\x0c\r":
        text = F.replace(text, F.lit(other), F.lit(" "))
    return F.split(text, " ")


def _bare(word: Column) -> Column:
    """A word in lower case without punctuation around it; most words are that already, which their ends tell."""
    last = F.substring(word, -1, 1)
    bare = F.when((last < "a") | (last > "z") | (word < "0"), F.btrim(word, F.lit(_PUNCTUATION))).otherwise(word)
    return F.when((word < "a") | (word > "{"), F.lower(bare)).otherwise(bare)


def _words(text: Column) -> Column:
    """The text's words, bare; those that look like names carry a mark."""
    def marked(parts: Column) -> Column:
        # A capital letter at the beginning of a sentence is no name.
        return F.transform(parts, lambda w, i: F.when(
            (w >= "A") & (w < "[") & (i > 0) & ~F.substring(F.get(parts, i - 1), -1, 1).isin(".", "!", "?", ""),
            F.concat(F.lit(_MARK), _bare(w))).otherwise(_bare(w)))

    return F.filter(_once(_split(text), marked), lambda w: (w != "") & (w != _MARK))


def _is_number(word: Column) -> Column:
    return (word >= "0") & (word < ":")


def _template(words: Column) -> Column:
    """For each word its hash, or the placeholder for its type."""
    return _once(words, lambda parts: F.transform(parts, lambda w, i: F.when(_is_number(w), F.lit(_NUMBER).cast("long")).when(
        w < "\x02", F.lit(_NAME).cast("long")).when(
        (i > 0) & _is_number(F.get(parts, i - 1)) & w.isin(UNITS), F.lit(_UNIT).cast("long")).otherwise(F.xxhash64(w))))


def _windows(template: Column, words: int) -> Column:
    """Hash of each window of a template; none where it is too short."""
    def of(parts: Column) -> Column:
        return F.when(F.size(parts) >= words, F.transform(
            F.sequence(F.lit(0), F.size(parts) - words), lambda i: F.xxhash64(*(F.get(parts, i + k) for k in range(words)))))

    return _once(template, of)


def _plain(words: Column) -> Column:
    """Words without the marks of names."""
    return F.transform(words, lambda w: F.replace(w, F.lit(_MARK), F.lit("")))


def _exact_items(read: DataFrame, items: DataFrame, words: int, alone_below: int) -> DataFrame | None:
    """(doc, item) for ``items`` whose words all stand in a document in a row, values unchanged; None without such items.

    An item's runs of up to ``words`` words must all lie in the document at one distance from their places in the item.
    """
    wanted = items.select("item", _plain(F.col("w")).alias("w")).where(F.size("w") > 0).withColumn("run", F.least(F.size("w"), F.lit(words)))
    # There are no more different lengths than ``words``.
    lengths = sorted(r.run for r in wanted.select("run").distinct().collect())
    if not lengths:
        return None

    def runs(length: int) -> Column:
        return F.transform(_windows(F.transform("w", lambda w: F.xxhash64(w)), length), lambda h: F.struct(F.lit(length).alias("run"), h.alias("hash")))

    asked = None
    for length in lengths:
        part = wanted.where(F.col("run") == length).select("item", F.size("w").alias("size"), F.posexplode(runs(length)).alias("at", "key"))
        asked = part if asked is None else asked.union(part)
    asked = asked.distinct().checkpoint()
    spread = None
    plain = read.select("doc", _plain(_words(F.col("text"))).alias("w"))
    for length in lengths:
        part = plain.select("doc", F.size("w").alias("total"), F.posexplode(runs(length)).alias("place", "key"))
        spread = part if spread is None else spread.union(part)
    met = spread.join(looked_up(asked), "key").where((F.col("size") >= alone_below) | (F.col("size") == F.col("total")))
    return met.groupBy("doc", "item", "size", "key.run", (F.col("place") - F.col("at")).alias("shift")).agg(
        F.countDistinct("at").alias("found")).where("found = size - run + 1").select("doc", "item").distinct()


def leaked_items(docs: DataFrame, benchmark: DataFrame, words: int = 5, share: float = 0.5, id_col: str = "doc_id",
                 text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text", clashing_share: float = 2 / 3,
                 alone_below: int = 3) -> DataFrame:
    """(doc id, item id, matched, windows, share) for every item of which a document holds at least ``share``.

    The share is that of the item's different windows of ``words`` words found in the document. A value of
    the item's placeholders must stand for one value only in an occurrence, and the other way round; windows
    with a changed value that breaks this do not count. If the rest of such occurrences is needed to reach
    ``share``, the document must hold at least ``clashing_share``. Windows
    with fewer than three plain words are not used. An item without any other window is one window as a whole, values
    unchanged; if it has fewer than ``alone_below`` words, which any text may hold by chance, it must be all that a document says.
    Null texts, texts without words and null ids match nothing; rows that share an id count as one document.
    """
    checkpoint_dir(docs.sparkSession)
    items = benchmark.select(F.col(item_col).alias("item"), _words(F.col(item_text_col).cast("string")).alias("w")).where(
        "item IS NOT NULL").withColumn("t", _template(F.col("w")))
    asked = items.select("item", "w", "t", F.posexplode(_windows(F.col("t"), words)).alias("at", "hash")).select(
        "item", "at", "hash", F.arrays_zip(F.slice("w", F.col("at") + 1, words).alias("value"),
                                           F.slice("t", F.col("at") + 1, words).alias("kind")).alias("parts")).where(
        F.size(F.filter("parts", lambda p: ~p["kind"].between(_NUMBER, _UNIT))) >= min(3, words)).distinct().checkpoint()
    counts = asked.groupBy("item").agg(F.countDistinct("hash").alias("windows"))

    read = docs.select(F.col(id_col).alias("doc"), F.col(text_col).cast("string").alias("text")).where("doc IS NOT NULL")
    spread = read.select("doc", F.posexplode(_windows(_template(_words(F.col("text"))), words)).alias("place", "found"))
    # Windows of one occurrence lie equally far from the item's own places.
    met = spread.join(looked_up(asked.select("item", "at", "hash")), F.col("found") == F.col("hash")).select(
        "doc", "item", "at", "hash", (F.col("place") - F.col("at")).alias("shift")).checkpoint()

    occurrence = ["doc", "item", "shift"]
    fillings = asked.select("item", "at", F.posexplode("parts").alias("k", "part")).where(
        F.col("part.kind").between(_NUMBER, _UNIT)).select("item", "at", "k", F.col("part.value").alias("theirs"))
    wanted = met.join(fillings, ["item", "at"]).select(
        *occurrence, "theirs", (F.col("shift") + F.col("at") + F.col("k")).alias("place")).distinct().checkpoint()
    found = read.join(looked_up(wanted.select("doc").distinct()), "doc", "left_semi").select(
        "doc", F.posexplode(_words(F.col("text"))).alias("place", "ours"))
    # An occurrence has no more slots than its item has words.
    slots = wanted.join(found, ["doc", "place"]).groupBy(*occurrence).agg(F.collect_set(F.struct("place", "theirs", "ours")).alias("slots"))
    pairs = F.array_distinct(F.transform("slots", lambda s: F.struct(s["theirs"], s["ours"])))
    one_to_one = (F.size(pairs) == F.size(F.array_distinct("slots.theirs"))) & (F.size(pairs) == F.size(F.array_distinct("slots.ours")))
    clashing = slots.where(~one_to_one).select(*occurrence, F.transform(
        F.filter("slots", lambda s: (s["theirs"] != s["ours"]) & F.exists(
            "slots", lambda other: (other["theirs"] == s["theirs"]) != (other["ours"] == s["ours"]))), lambda s: s["place"]).alias("clashes"))
    begin = F.col("shift") + F.col("at")
    matched = met.join(clashing, occurrence, "left").where(
        F.col("clashes").isNull() | ~F.exists("clashes", lambda place: place.between(begin, begin + words - 1))).groupBy("doc", "item", "hash").agg(
        F.max(F.col("clashes").isNull().cast("int")).alias("whole")).groupBy("doc", "item").agg(
        F.count("*").alias("matched"), F.sum("whole").alias("whole"))
    enough = (F.col("whole") / F.col("windows") >= share) | (F.col("share") >= max(share, clashing_share))
    leaked = matched.join(counts, "item").withColumn("share", F.col("matched") / F.col("windows")).where(enough).select(
        "doc", "item", "matched", "windows", "share")
    exact = _exact_items(read, items.join(counts, "item", "left_anti"), words, alone_below)
    if exact is not None:
        leaked = leaked.union(exact.select("doc", "item", F.lit(1).cast("long"), F.lit(1).cast("long"), F.lit(1.0)))
    return leaked.withColumnsRenamed({"doc": id_col, "item": item_col})
