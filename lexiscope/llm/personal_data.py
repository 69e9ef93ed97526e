"""Personal data: validated patterns, and identifiers that their contexts give away.

E-mail and IP addresses, card and phone numbers are found by pattern and check. They seed a search for
others: the words around a seed are a lexical pattern, and patterns and the instances they surround form a
graph. Scores pass between both sides for a few rounds; an unknown text that looks like an identifier is
added if trusted patterns agree on its kind. Those added are seeds of further patterns, until none is new.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from lexiscope.llm.corpus import lower_ascii, saved, table

KINDS = ("email", "ip", "card", "phone")
# Lookbehinds and possessive repeats keep each search linear in the text. They don't change its matches: a
# match that fails from the start of a run of its characters fails from within the run, too.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
#: A token with six digits at least may be an identifier.
CANDIDATE = r"(?<![^\x20\x09-\x0D])(?:[^0-9\x20\x09-\x0D]*+[0-9]){6}[^\x20\x09-\x0D]*+"
#: So may groups of digits with single blanks, dots, dashes or brackets between them, and addresses with "at" or
#: "dot" in brackets or written out.
JOINED = (r"(?<![\p{L}\p{N}])[(\[]?[0-9]++(?:[)\]]?[ ./-]?[(\[]?[0-9]++)++"
          r"|(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++(?: ?[(\[{<] ?(?:[aA][tT]|@) ?[)\]}>] ?| [aA][tT] |@)"
          r"[\p{L}\p{N}-]++(?:(?: ?[(\[{<] ?(?:[dD][oO][tT]|\.) ?[)\]}>] ?| [dD][oO][tT] |\.)[\p{L}\p{N}-]++)++")
ROUNDS = 3
#: Distinct seeds that a pattern needs, and the score from which patterns and instances are trusted.
SEEDS, TRUSTED = 5, 0.8
#: Elements of an array that are copied or searched together.
CHUNK = 128
CONTEXT = 64  # characters on either side in which the nearest word is looked for

_BYTE = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _valid(kind: str, value: Column) -> Column:
    digits = _digits(value)
    return {"email": F.lit(True), "ip": value.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$"),
            "card": F.length(digits).between(12, 19) & F.call_function("luhn_check", digits), "phone": F.length(digits).between(9, 15)}[kind]


def _chunks(items: Column) -> Column:
    """The array in arrays of CHUNK elements. Steps that copy or search an array take one of these, and stay short in long texts."""
    last = F.greatest(F.floor((F.size(items) - 1) / CHUNK).cast("int"), F.lit(0))
    return F.transform(F.sequence(F.lit(0), last), lambda i: F.slice(items, i * CHUNK + 1, CHUNK))


def _let(value: Column, use) -> Column:
    """use(value), which works value out once however often it is used."""
    return F.transform(F.array(value), use)[0]


def spans(text: Column, pattern: str) -> Column:
    """Leftmost matches of a pattern that don't overlap: array of (start, end, value, left, right), in code
    points, with the text on either side."""
    def paired(values: Column) -> Column:
        """Each match with the text up to it and after it. A text without a match isn't searched again."""
        def zipped(between: Column) -> Column:
            pairs = F.arrays_zip(between.alias("gap"), values.alias("value"), F.slice(between, 2, F.size(values)).alias("next"))
            return F.slice(pairs, 1, F.size(values))

        return F.when(F.size(values) > 0, _let(F.split(text, pattern, -1), zipped)).otherwise(F.array())

    span = "struct<start:int,end:int,value:string,left:string,right:string>"

    def extend(a: Column, p: Column) -> Column:
        return F.struct(
            (a["at"] + F.length(p["gap"]) + F.length(p["value"])).alias("at"),
            F.array_append(a["found"], F.struct(
                (a["at"] + F.length(p["gap"])).alias("start"), (a["at"] + F.length(p["gap"]) + F.length(p["value"])).alias("end"),
                p["value"].alias("value"), F.right(p["gap"], F.lit(CONTEXT)).alias("left"), F.left(p["next"], F.lit(CONTEXT)).alias("right"))).alias("found"))

    def placed(chunks: Column) -> Column:
        """The spans of all chunks, whose positions count from the start of their chunk."""
        starts = F.aggregate(chunks, F.array(F.lit(0)), lambda done, chunk: F.array_append(done, F.element_at(done, -1) + chunk["at"]))
        return _let(starts, lambda at: F.flatten(F.transform(chunks, lambda chunk, i: F.transform(chunk["found"], lambda s: F.struct(
            (s["start"] + at[i]).alias("start"), (s["end"] + at[i]).alias("end"), *[s[c].alias(c) for c in ("value", "left", "right")])))))

    none = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{span}>").alias("found"))
    chunks = _let(_let(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), paired), _chunks)
    return _let(F.transform(chunks, lambda chunk: F.aggregate(chunk, none, extend)), placed)


def _without(items: Column, others: Column, hit) -> Column:
    """The items for which hit(item, other) holds for none of the others. It may hold only where both overlap."""
    def compared(both: Column) -> Column:
        def kept(chunk: Column) -> Column:
            low, high = F.array_min(F.transform(chunk, lambda o: o["start"])), F.array_max(F.transform(chunk, lambda o: o["end"]))
            near = _let(F.struct(low.alias("low"), high.alias("high")), lambda r: F.filter(both["others"], lambda b: (b["start"] < r["high"]) & (r["low"] < b["end"])))
            return _let(near, lambda n: F.filter(chunk, lambda o: ~F.exists(n, lambda b: hit(o, b))))

        return F.flatten(F.transform(_chunks(both["items"]), kept))

    return _let(F.struct(F.array_sort(items).alias("items"), others.alias("others")), compared)


def _valid_spans(kind: str, text: Column) -> Column:
    return F.filter(spans(text, PATTERNS[kind]), lambda s: _valid(kind, s["value"]))


def _joined_spans(text: Column) -> Column:
    """Candidates of several tokens, and addresses. Numbers of one token are candidates as they are."""
    def possible(s: Column) -> Column:
        number = s["value"].rlike(r"^[(\[]?[0-9][0-9 ()\[\]./-]*$")
        return F.when(number, F.contains(s["value"], F.lit(" ")) & F.length(_digits(s["value"])).between(6, 19)
                      & ~s["right"].rlike(r"^[\p{L}\p{N}]")).otherwise(True)

    return F.filter(spans(text, JOINED), possible)


def _numbered(found: str, kind: int) -> Column:
    return F.transform(found, lambda s: F.struct(s["start"].alias("start"), F.lit(kind).alias("kind"), s["end"].alias("end")))


def _nearest_words(span: Column) -> Column:
    """The lexical patterns of a span: the word before it and the word after it."""
    before = lower_ascii(F.regexp_extract(span["left"], r"([^\x20\x09-\x0D]++)[\x20\x09-\x0D]*$", 1))
    after = lower_ascii(F.regexp_extract(span["right"], r"^[\x20\x09-\x0D]*([^\x20\x09-\x0D]++)", 1))
    return F.array(F.concat(before, F.lit(" _")), F.concat(F.lit("_ "), after))


def _trusted_instances(edges: DataFrame) -> DataFrame:
    """For edges (pattern, value, kind), with a null kind where it is unknown: the values of unknown kind whose
    patterns give them one, as (value, kind).

    Trusted values are seeds from then on, so patterns that only they share are found, too; the search ends
    when no other value is trusted.
    """
    edges = saved(edges.distinct())
    seeds = edges.where("kind is not null").select("value", "kind", F.lit(1.0).alias("score")).distinct()
    unknown = saved(edges.where("kind is null").join(seeds.select("value").distinct(), "value", "left_anti").select("pattern", "value"))
    # patterns without an unknown value have nothing to give
    links = saved(edges.select("pattern", "value").distinct().join(unknown.select("pattern").distinct(), "pattern", "left_semi"))
    sizes = saved(links.groupBy("pattern").agg(F.count("*").alias("size")))
    trusted = unknown.select("value", F.lit(0).alias("kind")).limit(0)
    while True:
        scores = first = seeds.withColumn("seed", F.lit(1))
        for _ in range(ROUNDS):
            patterns = (links.join(scores, "value").groupBy("pattern", "kind").agg(F.sum("score").alias("sum"), F.sum("seed").alias("seeds"))
                        .where(F.col("seeds") >= SEEDS).join(sizes, "pattern").select("pattern", "kind", (F.col("sum") / F.col("size")).alias("score")))
            found = saved(unknown.join(patterns, "pattern").groupBy("value", "kind").agg(F.max("score").alias("score")))
            scores = first.unionByName(found.withColumn("seed", F.lit(0)))
        fresh = saved(found.groupBy("value").agg(F.max(F.struct("score", "kind")).alias("best")).where(F.col("best.score") >= TRUSTED)
                      .select("value", F.col("best.kind").alias("kind"), F.col("best.score").alias("score")))
        if fresh.isEmpty():
            return trusted
        trusted = trusted.unionByName(fresh.drop("score"))
        seeds = saved(seeds.unionByName(fresh))
        unknown = saved(unknown.join(fresh, "value", "left_anti"))


def _listed(found: Column) -> Column:
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(F.array_sort(found), lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def find_personal_data(docs: DataFrame) -> DataFrame:
    """One row per row of docs(doc_id, text, ...): doc_id, n_email, n_ip, n_card, n_phone, base_sha256, spans.

    The counts and the hash are of the validated patterns' matches; spans also lists what contexts gave away.
    Spans read kind:start:end in code points, by start, then kind. Null texts have none.
    """
    text = F.coalesce("text", F.lit(""))
    hint = {"email": "@", "ip": ".", "phone": "+"}  # no match without this character
    columns = {k: _valid_spans(k, F.when(F.contains(text, F.lit(hint[k])), text).otherwise("") if k in hint else text) for k in KINDS}
    found = docs.select("doc_id", F.xxhash64("doc_id", "text").alias("row_key"), spans(text, CANDIDATE).alias("others"), _joined_spans(text).alias("joined"),
                        *[c.alias(k) for k, c in columns.items()])
    base = F.concat(*[_numbered(k, i) for i, k in enumerate(KINDS)])
    found = found.withColumn("base", base).withColumn("others", F.concat("others", "joined")).drop("joined")
    found = saved(found.withColumn("others", _without(F.col("others"), F.col("base"), lambda o, b: (b["start"] < o["end"]) & (o["start"] < b["end"]))))

    value = lower_ascii(F.col("span.value"))
    seen = [found.select(F.explode(k).alias("span"), F.lit(i if k != "others" else None).cast("int").alias("kind")) for i, k in enumerate((*KINDS, "others"))]
    edges = seen[0]
    for part in seen[1:]:
        edges = edges.unionByName(part)
    edges = edges.select(F.explode(_nearest_words(F.col("span"))).alias("pattern"), value.alias("value"), "kind")
    trusted = _trusted_instances(edges)
    added = (found.select("row_key", F.explode("others").alias("span")).withColumn("value", value).join(trusted, "value")
             .groupBy("row_key").agg(F.collect_set(F.struct(F.col("span.start").alias("start"), "kind", F.col("span.end").alias("end"))).alias("added"))
             # of a number and its last group, both candidates, the number counts
             .select("row_key", _without(F.col("added"), F.col("added"), lambda a, b: (b["start"] <= a["start"]) & (a["end"] <= b["end"])
                                         & (b["end"] - b["start"] > a["end"] - a["start"])).alias("added")))
    return found.join(added, "row_key", "left").select(
        "doc_id", *[F.size(k).cast("long").alias(f"n_{k}") for k in KINDS], F.sha2(_listed(F.col("base")), 256).alias("base_sha256"),
        _listed(F.when(F.col("added").isNull(), F.col("base")).otherwise(F.concat("base", "added"))).alias("spans"))


def find_personal_data_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document."""
    return find_personal_data(table(spark, data_dir, "documents"))
