"""Personal data in texts: fixed formats, and identifiers found by their context.

Mail addresses, IP addresses, card and phone numbers are found by format. They
seed a bootstrap for identifiers that no format describes. The one or two words
before a known identifier form a pattern; a pattern is trusted if most of what
it introduces, plain words included, is known. What follows trusted patterns is
a candidate; it becomes known if most of its mentions stand behind trusted
patterns, so everyday words and numbers never do. Patterns and identifiers form
a graph that Spark scores in rounds. All work is done by SQL functions.

Arrays are exploded by the outer forms: for the others Spark first filters out
empty arrays, and to do so it would compute them a second time.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwise.llm.storage import stored

KINDS = ("email", "ip", "card", "phone")
_LOCAL = "[A-Za-z0-9._%+-]"
# Possessive repeats and the check of the character before a match keep long
# runs from being searched again at each of their characters; \G allows a match
# right behind the previous one.
FORMATS = {
    "email": rf"(?:(?<!{_LOCAL})|\G){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9]++(?:[\x20-][0-9]++)*+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
HINTS = {"email": "@", "ip": ".", "phone": "+"}
# A token is a run of digit groups, such as 555 010 9999, or of letters and digits
# with single signs inside. What stands before it belongs to its match, so matches
# join up to the text; the token itself is group 1.
TOKEN = (
    r"[^\p{L}\p{N}]*+([0-9]++(?:[\x20-][0-9]++)++(?![\p{L}\p{N}])"
    r"|[\p{L}\p{N}]++(?:[^\s\p{L}\p{N}:=#,;][\p{L}\p{N}]++)*+)"
)
BLOCK = 128


@dataclass(frozen=True)
class BootstrapSettings:
    rounds: int = 3
    min_known: int = 5  # different known identifiers behind a trusted pattern
    min_trust: float = 0.6  # share of a pattern's mentions that are known, and of a candidate's that follow trusted patterns


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _valid(kind: str, spans: Column) -> Column:
    return F.filter(spans, lambda span: _passes(kind, span["value"]))


def _passes(kind: str, value: Column) -> Column:
    if kind == "ip":
        part = lambda p: F.length(F.regexp_replace(p, "^0+", "")) <= 3
        return F.forall(F.split(value, r"\."), lambda p: part(p) & (F.right(p, F.lit(3)).cast("int") <= 255))
    if kind == "card":
        return F.length(_digits(value)).between(12, 19) & F.call_function("luhn_check", _digits(value))
    if kind == "phone":
        return F.length(_digits(value)).between(9, 15)
    return F.lit(True)


def _with_running_totals(frame: DataFrame, *names: str) -> DataFrame:
    """``frame`` with these arrays of sizes summed up to and including each element.

    Appending copies an array, so sizes are summed in blocks first, then the blocks' totals.
    """

    def fold(values: Column) -> Column:
        begin = F.struct(F.lit(0).alias("at"), F.array().cast("array<int>").alias("sums"))
        step = lambda done, size: F.struct((done["at"] + size).alias("at"), F.concat(done["sums"], F.array(done["at"] + size)).alias("sums"))
        return F.aggregate(values, begin, step, lambda done: done["sums"])

    def blocks(name: str) -> Column:
        numbers = F.sequence(F.lit(0), F.floor(F.size(name) / BLOCK).cast("int"))
        return F.transform(numbers, lambda i: fold(F.slice(name, i * BLOCK + 1, BLOCK)))

    last = lambda block: F.coalesce(F.get(block, F.size(block) - 1), F.lit(0))
    shifted = lambda block, end: F.transform(block, lambda size: size + end - last(block))
    frame = frame.withColumns({name: blocks(name) for name in names})
    frame = frame.withColumns({f"{name}_totals": fold(F.transform(name, last)) for name in names})
    return frame.withColumns({name: F.flatten(F.zip_with(name, f"{name}_totals", shifted)) for name in names}).drop(*[f"{name}_totals" for name in names])


def _with_formats(texts: DataFrame) -> DataFrame:
    """``texts`` with ``known``: all valid spans of fixed format in ``text``, in order of start and kind.

    Each span has start, kind, end, value and gap, the text since the match before it.
    """
    text = F.col("text")

    def matches(kind: str, pattern: str) -> Column:
        may_hold = F.contains(text, F.lit(HINTS[kind])) if kind in HINTS else F.lit(True)
        if kind != "email":
            may_hold &= text.rlike("[0-9]")
        hits = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
        pairs = F.zip_with(hits, F.split(text, pattern, -1), lambda hit, gap: F.struct(hit.alias("value"), gap.alias("gap")))
        return F.when(may_hold, F.filter(pairs, lambda one: one["value"].isNotNull())).otherwise(F.array())

    def spans(kind: str) -> Column:
        place = lambda one, end: F.struct(
            (end - F.length(one["value"])).alias("start"), F.lit(KINDS.index(kind)).alias("kind"), end.alias("end"), one["value"].alias("value"), one["gap"].alias("gap")
        )
        return _valid(kind, F.zip_with(kind, f"{kind}_end", place))

    found = texts.withColumns({kind: matches(kind, pattern) for kind, pattern in FORMATS.items()})
    ends = [f"{kind}_end" for kind in KINDS]
    found = found.withColumns({f"{kind}_end": F.transform(kind, lambda one: F.length(one["gap"]) + F.length(one["value"])) for kind in KINDS})
    found = _with_running_totals(found, *ends)
    return found.withColumn("known", F.array_sort(F.concat(*map(spans, KINDS)))).drop(*KINDS, *ends)


def _tokens(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(TOKEN), F.lit(1))


def _text(docs: DataFrame) -> Column:
    return F.coalesce(docs["text"].cast("string"), F.lit(""))


def _text_key(text: Column) -> Column:
    return F.struct(F.xxhash64(text).alias("a"), F.xxhash64(F.lit(1), text).alias("b"))


def _plain(spans: Column) -> Column:
    return F.transform(spans, lambda span: F.struct(*[span[name].alias(name) for name in ("start", "kind", "end", "value")]))


def _seeds(docs: DataFrame) -> DataFrame:
    """Mentions of personal data of fixed format: value, kind, the word before (one) and the two words before (two)."""
    spans = _with_formats(docs.select(_text(docs).alias("text"))).select(F.explode_outer("known").alias("span")).where("span IS NOT NULL")
    before = spans.select("span.value", "span.kind", F.slice(F.concat(F.array(F.lit(""), F.lit("")), _tokens(F.col("span.gap"))), -2, 2).alias("words"))
    return before.select(F.lower("value").alias("value"), "kind", F.col("words")[1].alias("one"), F.array_join("words", " ").alias("two"))


def _mentions(docs: DataFrame) -> DataFrame:
    """Every token of every text as value, with the word before (one) and the two words before (two)."""
    tokens = docs.select(_tokens(_text(docs)).alias("value"))
    behind = lambda n: F.concat(F.array_repeat(F.lit(""), n), "value")
    words = tokens.select(F.inline_outer(F.arrays_zip("value", behind(1).alias("one"), behind(2).alias("first")))).where("value IS NOT NULL")
    return words.select("value", "one", F.concat_ws(" ", "first", "one").alias("two"))


def _patterns(mentions: DataFrame, *columns: str) -> DataFrame:
    return mentions.select(F.explode(F.array("one", "two")).alias("pattern"), *columns).where("trim(pattern) != ''")


def _behind(mentions: DataFrame, trusted: DataFrame) -> DataFrame:
    """``mentions`` with the kind that a trusted pattern before them introduces, else null."""
    for name in ("one", "two"):
        side = trusted.select(F.col("pattern").alias(name), F.col("kind").alias(f"{name}_kind"))
        mentions = mentions.join(side, name, "left")
    return mentions.withColumn("kind", F.coalesce("two_kind", "one_kind")).drop("one_kind", "two_kind")


def _trusted_patterns(docs: DataFrame, known: DataFrame, settings: BootstrapSettings) -> DataFrame:
    """Patterns that mostly introduce ``known`` mentions (value, kind, one, two, n), with the kind they introduce."""
    values = _patterns(known, "value", "kind", "n").groupBy("pattern", "value").agg(F.sum("n").alias("n"), F.max("kind").alias("kind"))
    counted = values.groupBy("pattern").agg(F.count("*").alias("values"), F.sum("n").alias("n_known"), F.max("kind").alias("kind"))
    likely = stored(counted.where(F.col("values") >= settings.min_known), "likely-patterns")
    uses = _patterns(_mentions(docs)).join(likely.select("pattern"), "pattern").groupBy("pattern").agg(F.count("*").alias("n"))
    good = F.col("n_known") >= settings.min_trust * F.col("n")
    return stored(likely.join(uses, "pattern").where(good).select("pattern", "kind"), "trusted-patterns")


def learn_identifiers(docs: DataFrame, settings: BootstrapSettings = BootstrapSettings()) -> DataFrame:
    """Identifiers of no fixed format that the contexts in ``docs`` give away: value (lower case) and kind.

    Ends when a round trusts no further pattern, or after ``settings.rounds``.
    """
    seeds = stored(_seeds(docs).groupBy("value", "kind", "one", "two").agg(F.count("*").alias("n")), "known-mentions")
    known, n_trusted = seeds, 0
    identifiers = seeds.select("value", "kind").limit(0)
    for _ in range(settings.rounds):
        trusted = _trusted_patterns(docs, known, settings)
        if trusted.count() <= n_trusted:
            break
        n_trusted = trusted.count()
        candidates = _behind(_mentions(docs), trusted).where("kind IS NOT NULL").select("value").distinct()
        candidates = stored(candidates.join(seeds, "value", "left_anti"), "candidates")
        uses = _mentions(docs).join(candidates, "value").groupBy("value", "one", "two").agg(F.count("*").alias("n"))
        uses = stored(_behind(uses, trusted), "candidate-mentions")
        scored = uses.groupBy("value").agg(
            F.sum("n").alias("n"), F.sum(F.when(F.col("kind").isNotNull(), F.col("n"))).alias("n_behind"), F.max("kind").alias("kind")
        )
        identifiers = stored(scored.where(F.col("n_behind") >= settings.min_trust * F.col("n")).select("value", "kind"), "identifiers")
        known = seeds.unionByName(uses.drop("kind").join(identifiers, "value"))
    return identifiers


def _identifier_spans(docs: DataFrame, identifiers: DataFrame) -> DataFrame:
    """Places of all mentions of ``identifiers`` by text: text_key and found (start, kind, end, value)."""
    texts = docs.select(_text_key(_text(docs)).alias("text_key"), _text(docs).alias("text"))
    tokens = texts.select("text_key", F.explode_outer(F.array_distinct(_tokens(F.col("text")))).alias("value"))
    holders = stored(tokens.join(identifiers, "value").select("text_key").distinct(), "texts-with-identifiers")
    # Lower-casing may change a text's length, so places come from the text as it is.
    match = lambda group: F.regexp_extract_all("text", F.lit(TOKEN), F.lit(group))
    placed = texts.join(holders, "text_key", "left_semi").select("text_key", match(1).alias("token"), F.transform(match(0), F.length).alias("end"))
    each = _with_running_totals(placed, "end").select("text_key", F.inline_outer(F.arrays_zip("token", "end")))
    each = each.withColumn("value", F.lower("token")).join(identifiers, "value")
    span = F.struct((F.col("end") - F.length("token")).alias("start"), "kind", "end", F.col("token").alias("value"))
    return each.groupBy("text_key").agg(F.collect_set(span).alias("found"))


def _with_spans(docs: DataFrame, settings: BootstrapSettings) -> DataFrame:
    """``docs`` as the struct ``doc``, with ``known`` and ``spans``; texts stay where they are unless very many hold learned identifiers."""
    found = stored(_identifier_spans(docs, learn_identifiers(docs, settings)), "identifier-spans")
    rows = docs.select(F.struct(*docs.columns).alias("doc"), _text_key(_text(docs)).alias("text_key"), _text(docs).alias("text"))
    rows = _with_formats(rows).select("doc", "text_key", _plain(F.col("known")).alias("known"))
    apart = lambda one: ~F.exists("known", lambda k: (k["start"] < one["end"]) & (one["start"] < k["end"]))
    both = F.when(F.col("found").isNull(), F.col("known")).otherwise(F.array_sort(F.concat("known", F.filter("found", apart))))
    return rows.join(found, "text_key", "left").select("doc", "known", both.alias("spans"))


def find_personal_data(docs: DataFrame, settings: BootstrapSettings = BootstrapSettings()) -> DataFrame:
    """Every row of ``docs`` with its personal data.

    Columns: doc_id, ``known`` (spans of fixed format) and ``spans`` (these and
    all mentions of identifiers learned by context), arrays of (start, kind, end,
    value) in order of start and kind; positions count characters, the end is
    exclusive, ``kind`` is a place in ``KINDS``. Null and empty texts hold nothing;
    repeated rows give repeated results; other columns are ignored.
    """
    return _with_spans(docs.select("doc_id", "text"), settings).select(F.col("doc.doc_id").cast("long").alias("doc_id"), "known", "spans")


def span_count(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda span: span["kind"] == KINDS.index(kind))).cast("long")


def span_list(spans: Column) -> Column:
    """The spans as kind:start:end, comma-joined."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["end"])), ",")


def masked_texts(docs: DataFrame, settings: BootstrapSettings = BootstrapSettings()) -> DataFrame:
    """``docs`` with the personal data in ``text`` replaced by its kind, as in ``<email>``.

    Null and repeated ids make no difference. Null texts stay null.
    """
    text = F.col("doc.text")
    # Overlapping spans are masked as one, named for the first.
    begin = F.struct(F.lit(0).alias("at"), F.lit("").alias("done"))

    def step(state: Column, span: Column) -> Column:
        gap = F.substring(text, state["at"] + 1, span["start"] - state["at"])
        name = F.concat(F.lit("<"), F.array(*map(F.lit, KINDS))[span["kind"]], F.lit(">"))
        inside = span["start"] < state["at"]
        return F.struct(
            F.greatest(state["at"], span["end"]).alias("at"),
            F.when(inside, state["done"]).otherwise(F.concat(state["done"], gap, name)).alias("done"),
        )

    rest = lambda state: F.concat(state["done"], F.substring(text, state["at"] + 1, F.length(text)))
    masked = F.when(F.size("spans") == 0, text).otherwise(F.aggregate("spans", begin, step, rest))
    return _with_spans(docs, settings).select(*[masked.alias("text") if name == "text" else F.col("doc")[name].alias(name) for name in docs.columns])
