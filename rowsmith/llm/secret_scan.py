"""Find secrets in documents through an inverted index of trigrams.

Each rule is a regular expression. From its parsed form follow the trigrams that every match must
hold, as alternatives of trigram sets. The index lists the documents that hold each of these trigrams;
documents that hold all trigrams of an alternative are candidates, and only there does the expression
run. Rules without mandatory trigrams run on every document.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable
from dataclasses import dataclass
from re import _constants as kind, _parser as parser

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsmith.llm.components import free_names
from rowsmith.sources.tables import read_table


@dataclass(frozen=True)
class Rule:
    """A kind of secret. ``regex`` finds it; ``least`` is the length that group ``value`` (0: all) must have."""

    name: str
    regex: str
    value: int = 0
    least: int = 1


# Each rule finds its matches from left to right; they do not overlap. \x20 is a space.
RULES = [
    Rule("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 20),
    Rule("hex", r"[0-9a-f]{24,}"),
    Rule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"),
    Rule("github", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("google", r"AIza[A-Za-z0-9_-]{35}"),
    Rule("jwt", r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}"),
]
MOST_ALTERNATIVES = 64

Alternatives = set[frozenset[str]]  # of trigram sets: a match holds all trigrams of at least one


def trigrams(regex: str) -> Alternatives:
    """The trigrams, in lower case, that every match of ``regex`` must hold; an empty set among them: none."""

    def joined(parts: list[set[str]]) -> set[str]:
        texts = {""}
        for options in parts:
            texts = {a + b for a in texts for b in options}
        return texts

    def grams(text: str) -> frozenset[str]:
        return frozenset(text[i : i + 3] for i in range(len(text) - 2))

    def of(sequence) -> Alternatives:
        found: Alternatives = {frozenset()}
        run: list[set[str]] = []  # the characters possible at adjacent places

        def add(more: Alternatives) -> None:
            nonlocal found
            both = {a | b for a in found for b in more}
            found = both if len(both) <= MOST_ALTERNATIVES else found

        def end_run() -> None:
            if len(run) >= 3:
                add({grams(text) for text in joined(run)})
            run.clear()

        for op, value in sequence:
            if op is kind.LITERAL:
                run.append({chr(value).lower()})
            elif op is kind.IN and all(o is kind.LITERAL for o, _ in value) and len(value) <= 8 and len(joined(run)) <= 8:
                run.append({chr(v).lower() for _, v in value})
            else:
                end_run()
                if op is kind.SUBPATTERN:
                    add(of(value[-1]))
                elif op is kind.BRANCH:
                    add({s for branch in value[1] for s in of(branch)})
                elif op is kind.MAX_REPEAT and value[0] >= 1:
                    add(of(value[2]))
        end_run()
        return found

    return of(parser.parse(regex))


def queries(rules: list[Rule]) -> dict[str, Alternatives]:
    """Trigram queries of the rules that have mandatory trigrams in every alternative."""
    found = {rule.name: trigrams(rule.regex) for rule in rules}
    return {name: sets for name, sets in found.items() if frozenset() not in sets}


def _one_of(grams: list[str]) -> str:
    """A pattern that finds all of ``grams``, overlapping ones too; grouped by first character."""
    by_first = defaultdict(list)
    for gram in sorted(grams):
        by_first[gram[0]].append(re.escape(gram[1:]))
    firsts = "".join(re.escape(c) for c in by_first)
    return f"(?=[{firsts}])(?=({'|'.join(f'{re.escape(c)}(?:{'|'.join(rest)})' for c, rest in by_first.items())}))"


def postings(docs: DataFrame, grams: list[str], key: list[str]) -> DataFrame:
    """The inverted index: a row of ``gram`` and ``key`` for each document and each of ``grams`` it holds."""
    held = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(_one_of(grams)), F.lit(1)))
    return docs.select(*key, F.explode(held).alias("gram"))


def candidates(index: DataFrame, asked: dict[str, Alternatives], key: list[str], into: str = "rules") -> DataFrame:
    """Per document that fits a trigram query: its ``key`` and an array of the names of the rules to try on it."""
    sets = [(name, n, gram, len(grams)) for name, found in sorted(asked.items())
            for n, grams in enumerate(sorted(found, key=sorted)) for gram in sorted(grams)]
    table = index.sparkSession.createDataFrame(sets, "rule string, alternative int, gram string, size int")
    met = index.distinct().join(F.broadcast(table), "gram").groupBy(*key, "rule", "alternative", "size").count()
    return met.where("count = size").groupBy(*key).agg(F.collect_set("rule").alias(into))


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` worked out once, however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def running_totals(lengths: Column) -> Column:
    """The sum of an array of integers up to each element.

    Appending to an array copies it. So the array is summed in blocks as long as there are blocks, which
    keeps copies short for texts with very many matches.
    """
    def totals(values: Column) -> Column:
        start = F.struct(F.lit(0).alias("sum"), F.array().cast("array<int>").alias("sums"))
        add = lambda done, x: F.struct((done["sum"] + x).alias("sum"), F.concat(done["sums"], F.array(done["sum"] + x)).alias("sums"))
        return F.aggregate(values, start, add, lambda done: done["sums"])

    size = F.ceil(F.sqrt(F.size(lengths))).cast("int")
    starts = F.when(F.size(lengths) > 0, F.sequence(F.lit(1), F.size(lengths), F.greatest(size, F.lit(1)))).otherwise(F.array().cast("array<int>"))
    blocks = F.transform(starts, lambda start: totals(F.slice(lengths, start, size)))
    return _with(blocks, lambda sums: _with(
        totals(F.transform(sums, lambda block: F.element_at(block, -1))), lambda ends: F.flatten(F.transform(
            sums, lambda block, n: F.transform(block, lambda x: x + F.coalesce(F.get(ends, n - 1), F.lit(0)))))))


def spans(text: Column, rule: Rule) -> Column:
    """Matches of a rule as structs ``start`` and ``end`` (exclusive), in code points."""
    chained = F.lit(rf"(?s)\G(.*?)({rule.regex})")  # from the end of one match to the end of the next
    part = lambda group: F.regexp_extract_all(text, chained, F.lit(group))
    length = lambda group: F.transform(part(group), F.length)
    rows = F.arrays_zip(length(1).alias("gap"), length(2).alias("hit"), length(rule.value + 2).alias("value"))

    def placed(rows: Column) -> Column:
        ends = running_totals(F.transform(rows, lambda row: row["gap"] + row["hit"]))
        found = F.zip_with(rows, ends, lambda row, end: F.struct(
            (end - row["hit"]).alias("start"), end.alias("end"), (row["value"] >= rule.least).alias("fits")))
        return F.transform(F.filter(found, lambda s: s["fits"]), lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end")))

    return _with(rows, placed)


def find_secrets(docs: DataFrame, rules: list[Rule] = RULES, into: str = "secrets") -> DataFrame:
    """Add column ``into``: an array of (``start``, ``rank``, ``end``, ``kind``) of all secrets in each whole text.

    Spans are in order of their start, then of the rules. Null and empty texts have none. Rows with the
    same id or text are told apart by both, and repeated rows stay repeated. A column already named
    ``into`` is replaced.
    """
    text = F.coalesce("text", F.lit(""))
    *key, tried = free_names(docs, "id_key", "text_key", "tried")
    keyed = docs.withColumns({key[0]: F.coalesce(F.col("doc_id").cast("string"), F.lit("")), key[1]: F.xxhash64(text)})
    asked = queries(rules)
    if asked:
        grams = sorted({g for sets in asked.values() for s in sets for g in s})
        keyed = keyed.join(candidates(postings(keyed, grams, key), asked, key, tried), key, "left")
    none = F.array().cast("array<struct<start:int,rank:int,end:int,kind:string>>")
    found = []
    for rank, rule in enumerate(rules):
        kind_columns = F.lit(rank).alias("rank"), F.lit(rule.name).alias("kind")
        named = F.transform(spans(text, rule), lambda s: F.struct(s["start"].alias("start"), kind_columns[0], s["end"].alias("end"), kind_columns[1]))
        found.append(F.when(F.array_contains(tried, rule.name), named).otherwise(none) if rule.name in asked else named)
    return keyed.withColumn(into, F.sort_array(F.concat(*found))).drop(*key, tried)


def redact(docs: DataFrame, rules: list[Rule] = RULES, mask: str = "[secret]") -> DataFrame:
    """``docs`` with each secret in ``text`` replaced by ``mask``; all rows and columns stay."""
    (secrets,) = free_names(docs, "secrets")
    found = find_secrets(docs, rules, secrets)

    def add(done: Column, span: Column) -> Column:
        # An overlapping span only extends the part that is masked.
        more = F.concat(done["text"], F.substring("text", done["at"] + 1, span["start"] - done["at"]), F.lit(mask))
        return F.struct(F.greatest(done["at"], span["end"]).alias("at"),
                        F.when(span["start"] >= done["at"], more).otherwise(done["text"]).alias("text"))

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"))
    masked = F.aggregate(secrets, start, add, lambda done: F.concat(done["text"], F.substring(F.col("text"), done["at"] + 1, F.length("text"))))
    return found.withColumn("text", F.when(F.size(secrets) > 0, masked).otherwise(F.col("text"))).select(*docs.columns)


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Per document of ``documents``: counts of assigned secrets, access keys and long hex codes, and all spans."""
    found = find_secrets(read_table(spark, root, "documents").select("doc_id", "text"))
    # Read from a one-row generator, so that no span is searched for twice.
    found = found.select("doc_id", F.explode(F.array("secrets")).alias("secrets"))
    base = ["assign", "access", "hex"]
    listed = lambda rows: F.array_join(F.transform(rows, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda name: F.size(F.filter("secrets", lambda s: s["kind"] == name)).cast("long").alias(f"n_{name}")
    return found.select(
        "doc_id", *map(count, base),
        F.sha2(listed(F.filter("secrets", lambda s: s["kind"].isin(base))).cast("binary"), 256).alias("base_sha256"),
        listed(F.col("secrets")).alias("spans"))
