"""Personal data in texts: four stated forms, and identifiers that the corpus itself teaches.

E-mail addresses, IP addresses, card and phone numbers have forms of their own.  These finds are the
seeds of a bootstrapped search for identifiers that lack such a form:

1. Seeds induce lexical patterns: the two words in front of them ("write to"), whatever white space parts them.
2. Patterns and the tokens behind them (instances) make a graph.  A pattern scores by the
   share of its instances that are known identifiers; an instance by the patterns that it is seen
   behind.  A few rounds let confident patterns vouch for instances, and those for further patterns.
3. Where a pattern of high confidence stands before a token with a digit or an @, that token is an identifier too,
   with the groups of digits that follow a number ("017 555 7713").
4. Identifiers found this way are seeds of a second search, for patterns that no stated form stands behind.

Everything runs in DataFrame functions.  Positions count code points; ends are exclusive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farcover import config

KINDS = ("email", "ip", "card", "phone")
# Private-use characters mark, in a copy of the text, a dot or separator that joins two labels or digits.
# Joined forms are then plain runs of characters, which take no deep recursion to match however long they are.
_DOT, _GAP = "\ue000", "\ue001"
_LOCAL = rf"A-Za-z0-9._%+{_DOT}-"
_FORMS = {
    # A match starts where a run of its characters does, or where the match before it ended.
    "email": rf"(?:\G|(?<![{_LOCAL}]))[{_LOCAL}]++@[A-Za-z0-9-]++{_DOT}[A-Za-z0-9{_DOT}-]++",
    "ip": rf"(?:\G|(?<![0-9]))[0-9]++{_DOT}[0-9]++{_DOT}[0-9]++{_DOT}[0-9]++",
    "card": rf"[0-9][0-9{_GAP}]++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
_BLANK, _TOKEN = r"[\x20\x09-\x0D]", r"[^\x20\x09-\x0D]"
_MARKED = rf"(?<!{_TOKEN})[^\x20\x09-\x0D0-9@]*+[0-9@]{_TOKEN}*+"  # a word with a digit or an @
_GROUPS = rf"^(?:\x20++[(]?[0-9]++(?:[().-]++[0-9]++)*+(?=[).,;:!?]*+(?:{_BLANK}|\z)))*+"
_SLOTS = 1 << 20
_PART = 1000  # code points
_PARTS = f"regexp_extract_all(text, '(?s).{{1,{_PART}}}', 0)"
_SPANS = "array<struct<kind: string, start: int, end: int>>"


def _quoted(pattern: str) -> str:
    return "'" + pattern.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _let(name: str, value: str, body: str) -> str:
    """SQL that computes a value once and uses it under a name, also inside lambda functions."""
    return f"transform(array({value}), {name} -> {body})[0]"


def _matches(column: str, pattern: str, more: str = "") -> str:
    """SQL for all leftmost matches of a pattern that do not overlap: their text, start and end, and further fields."""
    found = f"transform(hits, (h, i) -> struct(h AS hit, get(ends, i) - length(h) AS start, get(ends, i) AS end{more}))"
    # Ends are running sums, taken a hundred sizes at a time so that many matches stay cheap (a slice would copy the whole array each time).
    ends = """transform(sizes, (n, i) -> aggregate(sequence(i div 100 * 100, i), 0, (a, j) -> a + get(sizes, int(j))) + get(blocks, int(i div 100)))"""
    sums = "transform(sequence(0, size(sizes) div 100), b -> aggregate(slice(sizes, b * 100 + 1, 100), 0, (a, x) -> a + x))"
    blocks = _let("sums", sums, "transform(sums, (n, b) -> aggregate(slice(sums, 1, b), 0, (a, x) -> a + x))")
    steps = [
        ("hits", f"regexp_extract_all({column}, {_quoted(pattern)}, 0)"), ("gaps", f"split({column}, {_quoted(pattern)}, -1)"),
        ("sizes", "transform(hits, (h, i) -> length(h) + length(get(gaps, i)))"), ("blocks", blocks), ("ends", ends),
    ]
    for name, value in reversed(steps):
        found = _let(name, value, found)
    return f"if({column} RLIKE {_quoted(pattern)}, {found}, array())"


_DIGITS = "translate(x.hit, translate(x.hit, '0123456789', ''), '')"
_LUHN = f"""aggregate(transform(split(reverse({_DIGITS}), ''), (d, i) ->
    if(i % 2 = 0, int(d), int(d) * 2 - if(int(d) > 4, 9, 0))), 0, (a, d) -> a + d) % 10 = 0"""
_VALID = {
    "email": "true",
    "ip": f"forall(split(x.hit, '{_DOT}'), p -> length(ltrim('0', p)) < 3 OR length(ltrim('0', p)) = 3 AND ltrim('0', p) <= '255')",
    "card": f"length({_DIGITS}) BETWEEN 16 AND 19 AND {_LUHN}",
    "phone": f"length({_DIGITS}) BETWEEN 8 AND 15",
}


def add_stated_forms(docs: DataFrame, name: str = "found") -> DataFrame:
    """Adds an array of ``kind``, ``start`` and ``end`` by kind, then start.

    E-mail addresses need a dot in the domain; IP addresses have parts up to 255; card numbers have 16 to 19 digits and
    a right check digit; phone numbers have a plus sign and 8 to 15 digits.  A null text holds none.
    """
    # A text with neither digit nor @ holds none of these forms, which one quick look tells.
    docs, given = docs.withColumn("__text", F.expr("if(text RLIKE '[0-9@]', text, '')")), docs
    plain = f"translate(__text, '{_DOT}{_GAP}', '\ue002\ue002')"
    joined = docs.withColumn("__dots", F.expr(rf"regexp_replace({plain}, '(?<=[A-Za-z0-9-])[.](?=[A-Za-z0-9-])', '{_DOT}')"))
    joined = joined.withColumn("__gaps", F.expr(rf"regexp_replace({plain}, '(?<=[0-9])[ -](?=[0-9])', '{_GAP}')"))
    source = {"email": "__dots", "ip": "__dots", "card": "__gaps", "phone": "__text"}
    lists = [
        f"transform(filter({_matches(source[kind], _FORMS[kind])}, x -> {_VALID[kind]}), x -> struct('{kind}' AS kind, x.start AS start, x.end AS end))"
        for kind in KINDS
    ]
    found = joined.withColumns({f"__{kind}": F.expr(f"coalesce({sql}, array())") for kind, sql in zip(KINDS, lists)})
    return found.select(*(f"`{c}`" for c in given.columns if c != name), F.concat(*(f"__{kind}" for kind in KINDS)).alias(name))


def _context(before: str) -> str:
    """SQL for the last two words of a text that ends in white space: in lower case, one blank apart; null if there are fewer."""
    last = rf"(?<!{_TOKEN})({_TOKEN}++{_BLANK}++{_TOKEN}++){_BLANK}++\z"
    return f"nullif(lower(regexp_replace(regexp_extract({before}, {_quoted(last)}, 1), {_quoted(_BLANK + '+')}, ' ')), '')"


def _between(start: str, end: str) -> str:
    """SQL for the text from one position to another, out of ``parts``: its cost does not grow with the text before."""
    own = f"concat_ws('', transform(sequence(int(({start}) div {_PART}), int(greatest({start}, ({end}) - 1) div {_PART})), p -> get(parts, p)))"
    return f"substring({own}, ({start}) % {_PART} + 1, ({end}) - ({start}))"


def _seeds(docs: DataFrame) -> DataFrame:
    """The stated finds that two words stand before: ``key`` (of the text), ``start``, ``kind``, ``pattern`` and ``instance``."""
    # The last characters tell the context, unless its words are very long or begin the text.
    whole_words = f"regexp_extract(near, {_quoted(_BLANK + '(?s:.*)')}, 0)"
    pattern = f"if(right(near, 1) RLIKE {_quoted(_BLANK)}, coalesce(if(s.start > 200, {_context(whole_words)}, NULL), {_context(_between('0', 's.start'))}), NULL)"
    seed = _let("near", _between("greatest(0, s.start - 200)", "s.start"), f"struct(key, s.start AS start, s.kind AS kind, {pattern} AS pattern, {_between('s.start', 's.end')} AS instance)")
    seeds = _let("parts", _PARTS, f"filter(transform(found, s -> {seed}), x -> x.pattern IS NOT NULL)")
    return docs.where("size(found) > 0").select(F.explode(F.expr(_let("key", "sha2(text, 256)", seeds))).alias("x")).select("x.*")


def _marked_words(docs: DataFrame) -> DataFrame:
    """All words with a digit or an @ that two words stand before: ``key``, ``instance``, ``start``, ``end`` and ``pattern``."""
    # Matches are whole words, so the last two of them and what lies between hold the two words before the next.
    before = ", concat_ws('', get(hits, i - 2), get(gaps, i - 1), get(hits, i - 1), get(gaps, i)) AS before"
    marked = f"transform({_matches('text', _MARKED, before)}, x -> struct(key, x.hit AS instance, x.start AS start, x.end AS end, {_context('x.before')} AS pattern))"
    marked = _let("key", "sha2(text, 256)", f"filter({marked}, x -> x.pattern IS NOT NULL)")  # one digest for each text, not for each word
    return docs.where("text RLIKE '[0-9@]'").select(F.explode(F.expr(marked)).alias("x")).select("x.*")


def _held_by(table: DataFrame, wanted: DataFrame, column: str) -> DataFrame:
    """Rows of ``table`` whose ``column`` may be in ``wanted``: a table of bounded size sorts out most others before a shuffle."""
    slot = F.pmod(F.xxhash64(column), F.lit(_SLOTS))
    return table.withColumn("slot", slot).join(F.broadcast(wanted.select(slot.alias("slot")).distinct()), "slot", "left_semi").drop("slot")


def _count_contexts(docs: DataFrame, patterns: DataFrame) -> DataFrame:
    """How often two words that are one of ``patterns`` stand before a third: ``pattern`` and ``total``."""
    words = docs.select(F.split(F.lower("text"), f"{_BLANK}+").alias("words")).where("size(words) > 2")
    pairs = "transform(sequence(0, size(words) - if(element_at(words, -1) = '', 4, 3)), i -> concat(get(words, i), ' ', get(words, i + 1)))"
    pairs = words.where("size(words) > 3 OR element_at(words, -1) != ''").select(F.explode(F.expr(pairs)).alias("pattern"))
    return _held_by(pairs, patterns, "pattern").groupBy("pattern").agg(F.count("*").alias("total")).join(patterns.select("pattern").distinct(), "pattern", "left_semi")


def _announced(docs: DataFrame, seeds: DataFrame, least_seeds: int, least_score: float, rounds: int) -> tuple[DataFrame, DataFrame] | None:
    """Patterns of high confidence (``kind``, ``pattern``), and the words behind them that are no seeds: ``key``, ``kind``, ``start``, ``end`` and ``instance``."""
    patterns = seeds.groupBy("kind", "pattern").agg(F.countDistinct("instance").alias("seeds"), F.sum("count").alias("known")).where(F.col("seeds") >= least_seeds)
    patterns = patterns.drop("seeds").checkpoint()
    if patterns.isEmpty():
        return None
    marked = _held_by(_marked_words(docs), patterns, "pattern").groupBy("key", "start", "end", "pattern", "instance").count()
    marked = marked.join(patterns.select("pattern").distinct(), "pattern", "left_semi").join(seeds, ["key", "start"], "left_anti").checkpoint()

    # At best, all marked words behind a pattern are identifiers.  Most patterns are common words that even this
    # would not save: a part of the texts rules nearly all of them out before all texts are counted.
    behind = marked.groupBy("pattern").agg(F.sum("count").alias("behind"))
    patterns = patterns.join(behind, "pattern", "left").withColumn("most", (F.col("known") + F.coalesce("behind", F.lit(0))) / least_score).drop("behind").checkpoint()
    part = docs.where(F.pmod(F.xxhash64("text"), F.lit(16)) == 0)
    patterns = patterns.join(_count_contexts(part, patterns), "pattern", "left").where("total IS NULL OR total <= most").drop("total").checkpoint()
    patterns = patterns.join(_count_contexts(docs, patterns), "pattern").where("total <= most").checkpoint()

    edges = marked.groupBy("pattern", "instance").agg(F.sum("count").alias("count")).join(patterns.select("kind", "pattern"), "pattern").checkpoint()
    scored = patterns.withColumn("weight", F.col("known") / F.col("total"))
    for _ in range(rounds - 1):
        vouched = edges.join(scored.select("kind", "pattern", "weight"), ["kind", "pattern"]).groupBy("kind", "instance").agg(F.max("weight").alias("score"))
        gained = edges.join(vouched, ["kind", "instance"]).groupBy("kind", "pattern").agg(F.sum(F.col("count") * F.col("score")).alias("gained"))
        scored = patterns.join(gained, ["kind", "pattern"], "left").withColumn("weight", (F.col("known") + F.coalesce("gained", F.lit(0.0))) / F.col("total")).checkpoint()
    trusted = scored.where(F.col("weight") >= least_score).select("kind", "pattern").checkpoint()
    return trusted, marked.join(trusted, "pattern").select("key", "kind", "start", "end", "instance").checkpoint()


def learned_finds(docs: DataFrame, least_seeds: int = 5, least_score: float = 0.8, rounds: int = 3, turns: int = 2, least_length: int = 6) -> DataFrame | None:
    """Words that a pattern announces as identifiers: ``key`` (the text's SHA-256), ``kind``, ``start`` and ``end``; None without patterns.

    ``docs`` has ``text`` and ``found`` (see ``add_stated_forms``).  A pattern stands before at least ``least_seeds``
    different finds of the kind.  All such patterns are weighed, except those that could not reach ``least_score`` if every word
    with a digit or an @ behind them were an identifier.  In each further turn, identifiers of at least ``least_length`` characters
    that were found so far are seeds as well, wherever they stand, and can induce patterns that no stated form stands behind.
    """
    seeds = _seeds(docs).groupBy("key", "start", "kind", "pattern", "instance").count().checkpoint()
    finds = again = None
    for turn in range(turns):
        announced = _announced(docs, seeds, least_seeds, least_score, rounds)
        if announced is None:
            break
        patterns, new = announced
        finds = new if finds is None else finds.unionByName(new).unionByName(again.join(patterns, ["kind", "pattern"]).select(new.columns))
        trusted = new.where(F.length("instance") >= least_length).select("kind", "instance").distinct().checkpoint()
        if turn == turns - 1 or trusted.isEmpty():
            break
        found = _held_by(_marked_words(docs), trusted, "instance").join(trusted, "instance").groupBy("key", "start", "end", "kind", "pattern", "instance").count()
        found = found.join(seeds, ["key", "start"], "left_anti").checkpoint()
        again = found if again is None else again.unionByName(found)
        seeds = seeds.unionByName(found.drop("end"))
    return None if finds is None else finds.select("key", "kind", "start", "end").distinct()


def find_personal_data(docs: DataFrame, name: str = "spans") -> DataFrame:
    """Adds all spans, as an array of ``kind``, ``start`` and ``end`` by kind (as in ``KINDS``), then start; and ``stated``, those of a stated form."""
    kept = [c for c in docs.columns if c not in (name, "stated")]
    found = add_stated_forms(docs.select(*(f"`{c}`" for c in kept)), "__found")
    learned = learned_finds(found.select("text", F.col("__found").alias("found")))
    if learned is None:
        return found.select(*(f"`{c}`" for c in kept), F.col("__found").alias(name), F.col("__found").alias("stated"))
    learned = learned.groupBy(F.col("key").alias("__key")).agg(F.collect_list(F.struct("kind", "start", "end")).alias("__learned")).checkpoint()
    if learned.count() <= config.broadcast_max_rows(docs.sparkSession):
        learned = F.broadcast(learned)
    found = found.withColumn("__key", F.sha2("text", 256)).join(learned, "__key", "left")
    # A number goes on with the groups of digits behind it, up to the next stated find.
    reach = "coalesce(array_min(transform(filter(__found, s -> s.start >= x.end), s -> s.start)), length(text)) - x.end"
    more = f"if(substring(text, x.start + 1, x.end - x.start) RLIKE '^[+]?[(]?[0-9][0-9().-]*$', length(regexp_extract(substring(text, x.end + 1, {reach}), {_quoted(_GROUPS)}, 0)), 0)"
    new = f"transform(filter(__learned, x -> NOT exists(__found, s -> s.start < x.end AND x.start < s.end)), x -> struct(x.kind AS kind, x.start AS start, x.end + {more} AS end))"
    both = f"concat(__found, {new})"
    lists = ", ".join(f"array_sort(filter({both}, s -> s.kind = '{kind}'))" for kind in KINDS)
    spans = F.expr(f"if(__learned IS NULL, __found, concat({lists}))")
    return found.select(*(f"`{c}`" for c in kept), spans.alias(name), F.col("__found").alias("stated"))


def redact(docs: DataFrame) -> DataFrame:
    """Puts the kind in square brackets in place of each find in ``text``; spans that overlap count as one.  Null texts stay null."""
    found = find_personal_data(docs, "__spans")
    # Up to where earlier finds reach: the most of whole hundreds before, and of those since.
    hundreds = "transform(sequence(0, size(spans) div 100), b -> array_max(transform(slice(spans, b * 100 + 1, 100), o -> o.end)))"
    reach = "greatest(0, array_max(slice(tops, 1, i div 100)), array_max(transform(sequence(int(i div 100 * 100), i), j -> if(j < i, get(spans, j).end, 0))))"
    cut = f"concat({_between('reach', 's.start')}, '[', s.kind, ']')"
    pieces = f"transform(spans, (s, i) -> {_let('reach', reach, f'if(s.start >= reach, {cut}, NULL)')})"
    text = f"concat(array_join({pieces}, ''), {_between('array_max(tops)', 'length(text)')})"
    steps = [("spans", "array_sort(transform(__spans, s -> struct(s.start AS start, s.end AS end, s.kind AS kind)))"), ("tops", hundreds), ("parts", _PARTS)]
    for name, value in reversed(steps):
        text = _let(name, value, text)
    return found.withColumn("text", F.expr(f"if(size(__spans) > 0, {text}, text)")).select(*(f"`{c}`" for c in docs.columns))
