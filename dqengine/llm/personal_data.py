"""Personal data in documents: fixed formats, and identifiers found by the words that stand before them.

Formats find e-mail addresses, IP addresses, payment cards (checked by their check digit) and phone numbers.
They miss identifiers written in other ways. The phrases before known ones help: from the formats' finds as
seeds, a phrase gains confidence with the share of known identifiers among what follows it, and an unknown
identifier gains confidence from the phrases before it. Confident ones count as known in the next round, where
they bring in further phrases. A few rounds of this over the table of (phrase, identifier) pairs find further
identifiers; only phrases that mostly announce identifiers count.

All of it is expressions, joins and aggregations. Positions count characters, and ends are exclusive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dqengine.llm.prefilter import likely_in
from dqengine.plans.common import write_and_read
from dqengine.session import output_dir

KINDS = ("email", "ip", "card", "phone")
ROUNDS = 3
CONFIDENT = 0.6
FEWEST_KNOWN = 3
SPECIFIC = 0.5
SHORTEST = 5

# Written so that each run of characters is tried once: a match starts where its run starts or the last match ended.
_EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
_IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
_CARD = r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){13,18}(?![ -]?[0-9])"
_PHONE = r"\+[0-9][ ().0-9-]+[0-9]"
_IDENTIFIER = r"""(?<![^\s"'(<\[=:,;])[^\s"'()<>\[\]=:,;0-9@]*+[0-9@][^\s"'()<>\[\]=:,;]*+"""
# Prose is split where an identifier can start: at white space and after opening characters, which stay with the word.
_BREAK = r"""\s+|(?<=["'(<\[=:,;])(?![\s"'(<\[=:,;])"""
# Words with a digit or @ differ from record to record, so in phrases all of them, and the start of a text, are the same word.
_VARIES = r"""(?<![^\s"'(<\[=:,;])[^\s"'(<\[=:,;0-9@]*+[0-9@][^\s"'(<\[=:,;]*+"""
START = "0 "
_SPANS = "array<struct<start:bigint,end:bigint,value:string,lead:string>>"
_LEAD = 200


def found(text: Column, pattern: str) -> Column:
    """(start, end, value, lead) of all matches, from the lengths of the matches and of the text between them.

    lead is the last part of the text before the match, which may hold other matches. START stands before the text.
    """
    values, between = F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.split(text, pattern, -1)
    start = F.struct(F.lit(0).cast("bigint").alias("at"), F.lit(START).alias("before"), F.array().cast(_SPANS).alias("spans"))

    def last(part: Column) -> Column:
        return F.right(part, F.lit(_LEAD))

    def add(so_far: Column, pair: Column) -> Column:
        first = so_far["at"] + F.length(pair["between"])
        end = first + F.length(pair["value"])
        lead = last(F.concat(so_far["before"], last(pair["between"])))
        span = F.struct(first.alias("start"), end.alias("end"), pair["value"].alias("value"), lead.alias("lead"))
        return F.struct(end.alias("at"), last(F.concat(lead, last(pair["value"]))).alias("before"), F.concat(so_far["spans"], F.array(span)).alias("spans"))

    pairs = F.arrays_zip(values.alias("value"), F.slice(between, 1, F.size(values)).alias("between"))
    return F.aggregate(pairs, start, add, lambda done: done["spans"])


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _checks(value: Column) -> Column:
    """The check-digit rule of payment cards: from the right, every second digit counts double, less nine above nine."""
    digits = _digits(value)

    def worth(place: Column) -> Column:
        digit = F.substring(digits, -place, F.lit(1)).cast("int")
        double = digit * 2
        return F.when(place % 2 == 1, digit).when(double > 9, double - 9).otherwise(double)

    return F.aggregate(F.transform(F.sequence(F.lit(1), F.length(digits)), worth), F.lit(0), lambda a, b: a + b) % 10 == 0


def known_formats(text: Column) -> Column:
    """(start, kind, end, value, lead) of the fixed formats in a text, by start and then kind as in KINDS."""
    none = F.array().cast(_SPANS)
    parts = {
        "email": F.when(F.contains(text, F.lit("@")), found(text, _EMAIL)).otherwise(none),
        "ip": F.filter(F.when(F.rlike(text, F.lit(_IP)), found(text, _IP)).otherwise(none),
                       lambda s: F.forall(F.split(s["value"], r"\."), lambda part: part.rlike(r"^0*(25[0-5]|2[0-4][0-9]|1?[0-9]{1,2})$"))),
        "card": F.filter(F.when(F.rlike(text, F.lit(_CARD)), found(text, _CARD)).otherwise(none), lambda s: _checks(s["value"])),
        "phone": F.filter(F.when(F.contains(text, F.lit("+")), found(text, _PHONE)).otherwise(none),
                          lambda s: F.length(_digits(s["value"])).between(10, 15)),
    }

    def named(spans: Column, kind: int) -> Column:
        return F.transform(spans, lambda s: F.struct(s["start"].alias("start"), F.lit(kind).alias("kind"), s["end"].alias("end"), s["value"].alias("value"), s["lead"].alias("lead")))

    return F.array_sort(F.concat(*[named(spans, kind) for kind, spans in enumerate(parts.values())]))


def _words(text: Column) -> Column:
    """The lower-cased words of a text. The last one is empty if an identifier can follow the text."""
    return F.split(F.regexp_replace(F.lower(text), _VARIES, "0"), _BREAK)


def _phrase(lead: Column) -> Column:
    """The last two words before an identifier, or an empty string if neither is a word of its own."""
    return F.regexp_extract(F.array_join(F.slice(_words(lead), -3, 3), " "), r"""^(?=.*[^\s0"'(<\[=:,;])(\S+ \S+) $""", 1)


def _pair(first: Column, second: Column) -> Column:
    return F.xxhash64(first, second).alias("pair")


def _word_pairs(docs: DataFrame) -> DataFrame:
    """(pair, uses) of the neighbouring words used at least FEWEST_KNOWN times; rarer ones cannot be patterns."""
    words = _words(F.concat(F.lit(START), "text"))
    both = F.arrays_zip(words.alias("a"), F.slice(words, F.lit(2), F.greatest(F.size(words), F.lit(0))).alias("b"))
    used = docs.select(F.inline(both)).where("b is not null").select(_pair(F.col("a"), F.col("b")))
    return used.groupBy("pair").agg(F.count("*").alias("uses")).where(F.col("uses") >= FEWEST_KNOWN)


def _specific(phrases: DataFrame, uses: DataFrame) -> DataFrame:
    """The phrases (phrase, announces) that mostly stand before an identifier; those of ordinary prose do so now and then."""
    words = F.split("phrase", " ")
    known = phrases.select("phrase", "announces", _pair(words[0], words[1])).join(uses, "pair")
    return known.where(F.col("announces") >= SPECIFIC * F.col("uses")).select("phrase")


def _announced(seen: DataFrame, docs: DataFrame, path: str) -> DataFrame:
    """(value, kind) of identifiers that confident phrases announce.

    seen has a row for each identifier-like word with a phrase before it: phrase, value and, if known, kind.
    """
    pairs = write_and_read(seen.groupBy("phrase", "value").agg(F.max("kind").alias("named"), F.count("*").alias("n")), f"{path}/pairs")
    values = pairs.where("named is not null").groupBy("value").agg(F.lit(1.0).alias("belief"), F.max("named").alias("kind"), F.lit(False).alias("announced"))
    tried = specific = pairs.where("false").select("phrase")
    uses = None
    for turn in range(1, ROUNDS + 1):
        # Identifiers found in earlier rounds count as known, so the phrases before them become patterns too.
        sure = F.col("belief") >= CONFIDENT
        phrases = pairs.join(values, "value", "left").groupBy("phrase").agg(
            F.count_if(sure).alias("known"), F.avg(F.coalesce("belief", F.lit(0.0))).alias("trust"),
            F.mode(F.when(sure, F.col("kind")), True).alias("says"), F.sum("n").alias("announces"))
        phrases = write_and_read(phrases.where(F.col("known") >= FEWEST_KNOWN), f"{path}/phrases{turn}")
        fresh = write_and_read(phrases.join(tried, "phrase", "left_anti").select("phrase", "announces"), f"{path}/fresh{turn}")
        if not fresh.isEmpty():
            tried = tried.union(fresh.select("phrase"))
            uses = uses or write_and_read(_word_pairs(docs), f"{path}/uses")
            specific = specific.union(write_and_read(_specific(fresh, uses), f"{path}/specific{turn}"))
        if specific.isEmpty():
            break
        patterns = phrases.join(specific, "phrase", "left_semi").select("phrase", "trust", "says")
        doubt = 1 - F.coalesce("trust", F.lit(0.0))
        values = write_and_read(pairs.join(patterns, "phrase", "left").groupBy("value").agg(
            F.when(F.count("named") > 0, 1.0).otherwise(1 - F.exp(F.sum(F.log(F.greatest(doubt, F.lit(1e-9)))))).alias("belief"),
            F.coalesce(F.max("named"), F.max_by("says", F.struct("trust", "says"))).alias("kind"),
            (F.count("trust") > 0).alias("announced")).where("belief > 0"), f"{path}/values{turn}")
    return values.where(F.col("announced") & (F.col("belief") >= CONFIDENT)).select("value", "kind")


def personal_data(docs: DataFrame) -> DataFrame:
    """(doc_id, known, further) for each row of docs (doc_id, text; other columns are ignored).

    known and further are arrays of (start, kind, end, value) in text order, with kind as its place in KINDS:
    finds of the fixed formats, and identifiers that phrases announce. Both are empty for null and empty texts.

    Announced identifiers have a digit or @ and at least SHORTEST characters: shorter ones, such as house numbers,
    tell nobody apart. The two words before an identifier are looked for in the _LEAD characters before it.
    """
    path = output_dir(docs.sparkSession, "personal_data")
    text = F.coalesce("text", F.lit(""))
    words = F.when(text.rlike("[0-9@]"), found(text, _IDENTIFIER)).otherwise(F.array().cast(_SPANS))
    # Stored before further use, so that no text is searched twice.
    stored = write_and_read(docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", known_formats(text).alias("known"), words.alias("words")),
                            f"{path}/found")

    def is_free(word: Column) -> Column:
        return (F.length(word["value"]) >= SHORTEST) & ~F.exists("known", lambda k: (k["start"] < word["end"]) & (word["start"] < k["end"]))

    free = stored.select("row", F.inline(F.filter("words", is_free))).withColumn("kind", F.lit(None).cast("int"))
    seen = stored.select("row", F.inline("known")).unionByName(free).select(_phrase(F.col("lead")).alias("phrase"), "value", "kind").where("phrase <> ''")
    further = _announced(seen, docs, path)
    # What is found behind one phrase is marked wherever it stands.
    spans = (likely_in(free.drop("kind", "lead"), "value", further).join(further, "value")
             .groupBy("row").agg(F.array_sort(F.collect_set(F.struct("start", "kind", "end", "value"))).alias("further")))
    known = F.transform("known", lambda k: k.dropFields("lead"))
    return stored.join(spans, "row", "left").select("doc_id", known.alias("known"), F.coalesce("further", F.array().cast(spans.schema["further"].dataType)).alias("further"))
