"""Finds personal data in texts, and the words that would give it away.

Patterns find the data itself: e-mail and network addresses, card and phone
numbers. Words that stand near it are then weighed by information theory: the
pointwise mutual information of word and protected unit over the whole corpus,
as a share of the unit's own information. A unit is a value, but also what many
values have in common: the mail domain, the first digits of a number, the kind.
So a word can be weighed too where every value stands in one text only. A word
that tells nearly all about a unit is removed from the texts that hold it; one
that tells much is generalised.

Everything here is DataFrame functions; no text leaves the JVM.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paylake.llm.storage import materialise

MIN_DOCUMENTS = 3  # a word and a unit that meet in fewer texts prove nothing
MIN_EVIDENCE = 10.0  # nor do chance meetings with a common unit: texts times information, in nats
MIN_SENTENCES = 8  # below this, one changed sentence is too much for a near copy
REMOVE_FROM = 0.9  # share of a unit's information
GENERALISE_FROM = 0.7
MAX_BROADCAST_WORDS = 500_000  # more revealing words than this are looked for in several passes
_STEP = 128

# Possessive repeats and the look behind keep long runs of one kind linear; they find what the plain patterns find.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
_WORD = r"[\p{L}\p{N}]++"
_PIECE = r"(?s).{1,1000}[\p{L}\p{N}]*+"  # pieces tile a text and cut no word


def _check(kind: str) -> Callable[[Column], Column]:
    """A filter that drops matches which only look like the kind."""
    return lambda span: _valid(kind, span["value"])


def _valid(kind: str, found: Column) -> Column:
    if kind == "ip":
        part = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
        return found.rlike(rf"^{part}(?:\.{part}){{3}}$")
    digits = F.regexp_replace(found, "[^0-9]", "")
    if kind == "card":
        return F.length(digits).between(14, 19) & F.call_function("luhn_check", digits)
    return F.length(digits).between(10, 15) if kind == "phone" else F.lit(True)


def _with(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once for each row, however often the
    body, or a function inside it, refers to it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def _running(steps: Column) -> Column:
    """Running sums of an array, in blocks, so that long arrays stay cheap."""

    def add(total: Column, x: Column) -> Column:
        return total + x

    def within(block: Column, start: Column) -> Column:
        grown = F.aggregate(block, F.array(start), lambda done, x: F.concat(done, F.array(F.element_at(done, -1) + x)))
        return F.slice(grown, F.lit(2), F.size(block))

    def joined(blocks: Column) -> Column:
        sums = F.transform(blocks, lambda b: F.aggregate(b, F.lit(0), add))
        return _with(sums, lambda s: F.flatten(F.transform(blocks, lambda b, k: within(b, F.aggregate(F.slice(s, F.lit(1), k), F.lit(0), add)))))

    numbers = F.sequence(F.lit(0), F.floor((F.size(steps) - 1) / _STEP).cast("int"))
    return _with(F.transform(numbers, lambda k: F.slice(steps, k * _STEP + 1, _STEP)), joined)


def _found(text: Column, pattern: str, kind: str) -> Column:
    """Every match of a pattern as (start, kind, end, value), in characters."""
    gaps = F.transform(F.split(text, pattern, -1), lambda gap: F.length(gap))
    empty = F.array().cast("array<struct<start:int,kind:string,end:int,value:string>>")

    def spans(values: Column) -> Column:
        before = F.concat(F.array(F.lit(0)), F.transform(values, lambda v: F.length(v)))
        steps = F.zip_with(F.slice(gaps, F.lit(1), F.size(values)), F.slice(before, F.lit(1), F.size(values)), lambda a, b: a + b)
        placed = F.zip_with(
            _with(steps, _running), values,
            lambda start, v: F.struct(start.alias("start"), F.lit(kind).alias("kind"), (start + F.length(v)).alias("end"), v.alias("value")),
        )
        return F.when(F.size(values) > 0, placed).otherwise(empty)

    return _with(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), spans)


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def _in_order(spans: Column) -> Column:
    """By start, and kinds as listed: patterns first, then words."""
    place = F.create_map(*[F.lit(x) for i, k in enumerate([*PATTERNS, "remove", "generalise"]) for x in (k, i)])
    keyed = F.transform(spans, lambda s: F.struct(s["start"].alias("start"), place[s["kind"]].alias("place"), s.alias("span")))
    return F.transform(F.array_sort(keyed), lambda s: s["span"])


def _row_key() -> Column:
    return F.struct(F.xxhash64("doc_id", "text"), F.hash("text", "doc_id"))


def _sketches(text: Column) -> Column:
    """Four numbers of which near copies share at least one: each stands for three
    sentences picked by hash. Texts that share only a passage rarely agree. Texts
    of few sentences are copies only when all of them are equal."""
    sentences = F.transform(F.split(F.lower(text), r"\.\s|\n"), lambda s: F.xxhash64(F.trim(s)))

    def picked(hashes: Column) -> Column:
        def least(k: int) -> Column:
            return F.array_min(F.transform(hashes, lambda h: h.bitwiseXOR(F.xxhash64(F.lit(k)))))

        several = F.array(*[F.xxhash64(*[least(3 * i + j) for j in range(3)]) for i in range(4)])
        return F.when(F.size(hashes) >= MIN_SENTENCES, several).otherwise(F.array_repeat(F.xxhash64(hashes), 4))

    return _with(sentences, picked)


def _replaced(text: Column, spans: Column, shown: Callable[[Column], Column]) -> Column:
    """``text`` with ``shown`` in place of each span. Of spans that overlap, the first counts."""

    def put(done: Column, s: Column) -> Column:
        kept = F.substring(text, done["at"] + 1, s["start"] - done["at"])
        grown = F.struct(F.concat(done["text"], kept, shown(s)).alias("text"), s["end"].alias("at"))
        return F.when(s["start"] < done["at"], done).otherwise(grown)

    start = F.struct(F.lit("").alias("text"), F.lit(0).alias("at"))
    return F.aggregate(spans, start, put, lambda done: F.concat(done["text"], F.substring(text, done["at"] + 1, F.length(text))))


def personal_data(docs: DataFrame) -> DataFrame:
    """(doc_id, key, n_email, n_ip, n_card, n_phone, base, sketches, blanked) for
    every document; ``base`` holds what the patterns found, ``sketches`` tells copies,
    and ``blanked`` is the text without its personal data, null where there is none.
    Null texts count as empty."""
    text = F.coalesce("text", F.lit(""))
    none = F.array().cast("array<struct<start:int,kind:string,end:int,value:string>>")
    likely = {"email": F.contains(text, F.lit("@")), "phone": F.contains(text, F.lit("+"))}
    rows = docs.select("doc_id", _row_key().alias("key"), text.alias("text"))
    for kind, pattern in PATTERNS.items():
        spans = F.filter(_found(F.col("text"), pattern, kind), _check(kind))
        rows = rows.withColumn(f"_{kind}", F.when(likely.get(kind, F.col("text").rlike("[0-9]")), spans).otherwise(none))
    counts = [F.size(f"_{kind}").cast("long").alias(f"n_{kind}") for kind in PATTERNS]
    rows = rows.select("doc_id", "key", "text", *counts, _in_order(F.concat(*[f"_{kind}" for kind in PATTERNS])).alias("base"))
    blanked = F.when(F.size("base") > 0, _replaced(F.col("text"), F.col("base"), lambda s: F.repeat(F.lit(" "), s["end"] - s["start"])))
    return rows.select("*", _sketches(F.col("text")).alias("sketches"), blanked.alias("blanked")).drop("text")


def _units(span: Column) -> Column:
    """The protected units of a value: its kind, its mail domain or first digits, and itself."""
    kind, value = span["kind"], F.lower(span["value"])
    digits = F.regexp_replace(value, "[^0-9]", "")
    group = (
        F.when(kind == "email", F.substring_index(value, "@", -1)).when(kind == "ip", F.substring_index(value, ".", 2))
        .when(kind == "card", F.substring(digits, 1, 6)).otherwise(F.substring(digits, 1, 4))
    )
    return F.array(kind, F.concat(kind, F.lit(":"), group), F.concat(F.lit("="), F.when(kind.isin("card", "phone"), digits).otherwise(value)))


def _originals(found: DataFrame) -> DataFrame:
    """(key) of one document from every group of copies or near copies."""
    sketched = found.select("key", F.posexplode("sketches").alias("i", "sketch"))
    return sketched.groupBy("i", "sketch").agg(F.min("key").alias("key")).groupBy("key").count().where("count = 4").select("key")


def _words(texts: DataFrame) -> DataFrame:
    """(key, word): every word of every text, once and in lower case."""
    return texts.select("key", F.explode(F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(_WORD), F.lit(0)))).alias("word"))


def protected_units(found: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The texts with personal data, (key, text), which is blanked out there; and
    (key, unit, at), the numbers of the lines that hold each protected unit and of
    their neighbours."""
    texts = found.where(F.size("base") > 0).select("key", "base", F.col("blanked").alias("text")).dropDuplicates(["key"])
    line = F.size(F.split(F.substring(F.col("text"), F.lit(1), F.col("span.start")), "\n")) - 1
    placed = texts.select("key", "text", F.explode("base").alias("span")).select("key", _units(F.col("span")).alias("units"), F.sequence(line - 1, line + 1).alias("lines"))
    placed = placed.select("key", F.explode("units").alias("unit"), "lines").select("key", "unit", F.explode("lines").alias("line"))
    return texts.select("key", "text"), materialise(placed.groupBy("key", "unit").agg(F.collect_set("line").alias("at")), "units")


def disclosing_words(docs: DataFrame, found: DataFrame, texts: DataFrame, units: DataFrame) -> DataFrame:
    """(unit, word, share): words that reveal a protected unit, with the share of
    its information that they carry.

    Counts are of documents and cover the whole corpus; a group of copies or near
    copies counts once. Words inside personal data don't count.
    """
    originals = materialise(_originals(found), "originals")
    total = float(originals.count())
    own = texts.join(originals, "key", "left_semi")
    held = units.join(originals, "key", "left_semi")
    known = materialise(held.groupBy("unit").agg(F.count(F.lit(1)).alias("of_unit")).where(F.col("of_unit") >= MIN_DOCUMENTS), "known")
    near = held.join(known, "unit", "left_semi").join(own.select("key", F.split("text", "\n").alias("lines")), "key")
    spoken = _words(near.select(F.struct("key", "unit").alias("key"), F.array_join(F.transform("at", lambda i: F.get("lines", i)), " ").alias("text")))
    met = spoken.groupBy(F.col("key.unit").alias("unit"), "word").agg(F.count(F.lit(1)).alias("together")).where(F.col("together") >= MIN_DOCUMENTS)
    both = materialise(met, "together")

    aside = materialise(found.select("key").join(originals, "key", "left_anti").unionByName(texts.select("key")).distinct(), "aside")
    others = docs.select(_row_key().alias("key"), "text").join(aside.hint("merge"), "key", "left_anti")
    of_word = _words(others).unionByName(_words(own)).groupBy("word").agg(F.count(F.lit(1)).alias("of_word"))
    shared = F.log(total * F.col("together") / (F.col("of_unit") * F.col("of_word")))
    proven = F.startswith("unit", F.lit("=")) | (F.col("together") * shared >= MIN_EVIDENCE)
    weighed = both.join(known, "unit").join(of_word, "word").where(proven & (F.col("of_unit") < total))
    return weighed.select("unit", "word", (shared / F.log(total / F.col("of_unit"))).alias("share")).where(F.col("share") >= GENERALISE_FROM)


def places_of_words(docs: DataFrame, words: DataFrame) -> DataFrame:
    """(key, words): where each text holds any of ``words`` (word, share).

    The words go to the texts, in passes of a bounded number, so that no text is shuffled.
    """
    passes = words.count() // MAX_BROADCAST_WORDS + 1
    pieces = docs.select(_row_key().alias("key"), F.explode(_found(F.col("text"), _PIECE, "piece")).alias("piece"))
    said = pieces.select("key", "piece", F.explode(F.array_distinct(F.regexp_extract_all(F.lower("piece.value"), F.lit(_WORD), F.lit(0)))).alias("word"))
    kind = F.when(F.col("share") >= REMOVE_FROM, F.lit("remove")).otherwise(F.lit("generalise"))

    def moved(s: Column) -> Column:
        start = F.col("piece.start")
        return F.struct((start + s["start"]).alias("start"), kind.alias("kind"), (start + s["end"]).alias("end"), s["value"].alias("value"))

    same = F.filter(_found(F.col("piece.value"), _WORD, "word"), lambda s: F.lower(s["value"]) == F.col("word"))
    hits = [
        said.join(F.broadcast(words.where(F.pmod(F.xxhash64("word"), F.lit(passes)) == k)), "word").select("key", F.explode(F.transform(same, moved)).alias("span"))
        for k in range(passes)
    ]
    return reduce(DataFrame.unionByName, hits).groupBy("key").agg(F.collect_set("span").alias("words"))


def find_disclosures(docs: DataFrame) -> DataFrame:
    """Per document what has to go: (doc_id, key, n_email, n_ip, n_card, n_phone,
    base, spans).

    ``base`` is the personal data itself; ``spans`` adds the words that reveal any
    of the corpus, of kind ``remove`` or ``generalise``. Both are in order of start, as
    (start, kind, end, value) in characters, end exclusive.

    ``docs`` needs doc_id and text; other columns are ignored. A null text counts
    as empty. Repeated rows each return a row; those that repeat text and
    ``doc_id`` get the same result.
    """
    found = materialise(personal_data(docs), "personal")
    blanked, units = protected_units(found)
    words = disclosing_words(docs, found, blanked, units).groupBy("word").agg(F.max("share").alias("share"))
    added = places_of_words(docs, materialise(words, "words"))

    def outside(s: Column) -> Column:
        return ~F.exists("base", lambda b: (s["start"] < b["end"]) & (b["start"] < s["end"]))

    spans = F.when(F.col("words").isNull(), F.col("base")).otherwise(_in_order(F.concat("base", F.filter("words", outside))))
    return found.join(added, "key", "left").select(*found.drop("sketches", "blanked").columns, spans.alias("spans"))


def sanitise(docs: DataFrame, disclosures: DataFrame) -> DataFrame:
    """``docs`` with their text made safe: personal data becomes its kind in
    brackets, removed words vanish, and generalised ones keep only what sort of
    word they are. Of spans that overlap, the first counts."""
    known = disclosures.select("key", "spans").where(F.size("spans") > 0).dropDuplicates(["key"])
    rows = docs.select(F.struct("*").alias("doc"), "text", _row_key().alias("key")).join(known, "key", "left")

    def shown(s: Column) -> Column:
        general = F.when(s["value"].rlike(r"^\p{N}"), F.lit("[number]")).otherwise(F.lit("[word]"))
        return F.when(s["kind"] == "remove", F.lit("")).when(s["kind"] == "generalise", general).otherwise(F.concat(F.lit("["), s["kind"], F.lit("]")))

    safe = F.when(F.col("spans").isNull(), F.col("text")).otherwise(_replaced(F.col("text"), F.col("spans"), shown))
    return rows.withColumn("safe", safe).select(*[F.col("safe").alias("text") if c == "text" else F.col("doc").getField(c).alias(c) for c in docs.columns])


def disclosure_digest(disclosures: DataFrame) -> DataFrame:
    """Counts per kind, a checksum of the personal data's places, and all places as text."""
    counts = [f"n_{kind}" for kind in PATTERNS]
    return disclosures.select("doc_id", *counts, F.sha2(_listed(F.col("base")), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"))
