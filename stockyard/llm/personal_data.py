"""Personal data and credentials in texts, found with DataFrame functions alone.

Emails, IP addresses, payment cards and phone numbers have exact rules. Credentials don't: any
run of letters and digits could be one. Three labelers vote on each such run: its own form, a
gazetteer of words before it, and the punctuation of its context. Expectation-maximisation over the
counts of each combination of votes estimates how far each labeler can be trusted; the resulting
probabilities train a naive Bayes classifier over votes and shape, which decides.

All that leaves the executors is a table of vote and shape combinations, which are few by design.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockyard.session import checkpoint_root
from stockyard.sources.files import load_table

#: Kinds with exact rules, in the order in which spans with the same start are listed.
#: Possessive repeats and the conditions on where a match may begin keep the time linear in the text.
EXACT_KINDS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?+[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
SECRET = "secret"
KINDS = [*EXACT_KINDS, SECRET]
#: A run of eight or more letters and digits that has both.
_RUN = r"(?<![A-Za-z0-9_-])(?=[A-Za-z_-]*+[0-9])(?=[0-9_-]*+[A-Za-z])[A-Za-z0-9_-]{8,}+"
_SECRET_FORM = r"^(AKIA[0-9A-Z]{16}|[0-9a-f]{16,}|(?=.*[a-z])(?=.*[A-Z])(?=.*[0-9]).{20,})$"
_PLAIN_FORM = r"^([A-Za-z]+[-_]?[0-9]{1,4}|[0-9]{1,4}[-_]?[A-Za-z]+|[0-9]{4}-[0-9]{2}-[0-9]{2}.*)$"
#: Words that announce a credential, and words that announce some other number.
_SECRET_WORDS = r"(?i)(pass(word|wd|wort)|secret|token|api[_-]?key|access[_-]?key|credential|contraseña|clave)\W*$"
_OTHER_WORDS = r"(?i)\b(page|version|model|isbn|room|flight|order|invoice|figure|table)\W*$"
_ASSIGNED, _PROSE = r"[=:]\s*[\"']?$", r"(^|[A-Za-z,.;])\s*$"
BLOCK = 128  # matches that are folded together
_SPAN = "array<struct<start:int,kind:int,end:int,text:string,before:string>>"


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, r"[^0-9]", "")


def _luhn(digits: Column) -> Column:
    def add(total, place):
        digit = F.substring(digits, F.length(digits) - place, F.lit(1)).cast("int") * (place % 2 + 1)
        return total + F.when(digit > 9, digit - 9).otherwise(digit).cast("int")

    return F.aggregate(F.sequence(F.lit(0), F.length(digits) - 1), F.lit(0), add) % 10 == 0


def _valid(kind: str, match: Column) -> Column:
    if kind == "ip":
        return match.rlike(r"^(0*(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])(\.|$)){4}$")
    if kind == "card":
        return F.length(_digits(match)).between(14, 19) & _luhn(_digits(match))
    if kind == "phone":
        return F.length(_digits(match)).between(10, 15)
    return F.lit(True)


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` worked out only once."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _collect(items: Column, kind: str, advance: Callable[[Column, Column], Column],
             collect: Callable[[Column, Column], Column]) -> Column:
    """The list that a fold of ``collect`` over ``items`` fills, in a state of ``at`` and ``found``.

    Each step of a fold copies its state, so long lists are folded in blocks. ``advance`` gives ``at`` after
    an item, and with it the position where each block begins.
    """
    def join(blocks: Column) -> Column:
        begins = F.aggregate(
            blocks, F.struct(F.lit(0).alias("at"), F.array().cast("array<int>").alias("begins")),
            lambda state, block: F.struct(F.aggregate(block, state["at"], advance).alias("at"),
                                          F.concat(state["begins"], F.array(state["at"])).alias("begins")),
            lambda state: state["begins"])
        return F.flatten(F.zip_with(blocks, begins, lambda block, at: F.aggregate(
            block, F.struct(at.alias("at"), F.array().cast(kind).alias("found")), collect, lambda state: state["found"])))

    def split(whole: Column) -> Column:
        numbers = F.sequence(F.lit(0), F.floor(F.size(whole) / BLOCK).cast("int"))
        return F.transform(numbers, lambda i: F.slice(whole, i * BLOCK + 1, F.lit(BLOCK)))

    return _let(_let(items, split), join)


def _spans(text: Column, kind: str, pattern: str, needs: str) -> Column:
    """The valid matches of ``pattern``; texts without a match of ``needs`` are passed over.

    The text between matches gives their positions, in code points.
    """
    empty = F.array().cast(_SPAN)
    pieces = F.zip_with(F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
                        lambda gap, match: F.struct(gap.alias("gap"), match.alias("match")))

    def collect(state, piece):
        start = state["at"] + F.length(piece["gap"])
        end = start + F.coalesce(F.length(piece["match"]), F.lit(0))
        span = F.struct(start.alias("start"), F.lit(KINDS.index(kind)).alias("kind"), end.alias("end"),
                        piece["match"].alias("text"), F.right(piece["gap"], F.lit(24)).alias("before"))
        keep = piece["match"].isNotNull() & _valid(kind, piece["match"])
        return F.struct(end.alias("at"),
                        F.when(keep, F.concat(state["found"], F.array(span))).otherwise(state["found"]).alias("found"))

    def advance(at, piece):
        return at + F.length(piece["gap"]) + F.coalesce(F.length(piece["match"]), F.lit(0))

    return F.when(text.rlike(needs), _collect(pieces, _SPAN, advance, collect)).otherwise(empty)


def candidate_spans(text: Column) -> Column:
    """All exact spans of a text, and the runs that may be credentials, outside the exact ones."""
    text = F.coalesce(text, F.lit(""))
    needs = {"email": "@", "ip": r"[0-9]\.[0-9]", "card": r"[0-9](?:[\x20-]?[0-9]){13}", "phone": r"\+[0-9]"}
    exact = F.concat(*(_spans(text, kind, pattern, needs[kind]) for kind, pattern in EXACT_KINDS.items()))
    return F.array_sort(F.concat(exact, _spans(text, SECRET, _RUN, "[0-9]")))


def _vote(yes: Column, no: Column) -> Column:
    return F.when(yes, 1).when(no, -1).otherwise(0)


def span_features(span: Column) -> dict[str, Column]:
    """The votes of the three labelers on a run, and its shape; each has a handful of values."""
    text, before = span["text"], span["before"]
    size = F.length(text)
    return {
        "form_vote": _vote(text.rlike(_SECRET_FORM), text.rlike(_PLAIN_FORM)),
        "word_vote": _vote(before.rlike(_SECRET_WORDS), before.rlike(_OTHER_WORDS)),
        "context_vote": _vote(before.rlike(_ASSIGNED), before.rlike(_PROSE)),
        "length": F.least(size, F.lit(47)).cast("int") - F.least(size, F.lit(47)).cast("int") % 8,
        "digits": F.floor(F.length(_digits(text)) * 4 / size).cast("int"),
        "cases": text.rlike("[a-z]").cast("int") + 2 * text.rlike("[A-Z]").cast("int"),
    }


VOTES = ["form_vote", "word_vote", "context_vote"]


@dataclass
class SpanClassifier:
    """Naive Bayes: a log odds for each value of each feature, and the one they add to."""

    prior: float
    weights: dict[str, dict[int, float]]

    def accepts(self, span: Column) -> Column:
        score = F.lit(self.prior)
        for name, value in span_features(span).items():
            if table := self.weights.get(name):
                known = F.create_map(*map(F.lit, chain.from_iterable(table.items())))
                score = score + F.coalesce(F.element_at(known, value), F.lit(0.0))
        return score > 0


def estimate_votes(rows: list[dict], rounds: int = 50) -> list[float]:
    """Per combination of votes (``n`` runs each), the probability that its runs are credentials.

    Expectation-maximisation over each labeler's votes given the truth, starting from the
    majority. An abstention says nothing and weighs nothing.
    """
    chance = [1 / (1 + math.exp(-1.5 * sum(r[v] for v in VOTES))) for r in rows]
    for _ in range(rounds):
        yes = sum(r["n"] * p for r, p in zip(rows, chance, strict=True)) + 1
        no = sum(r["n"] * (1 - p) for r, p in zip(rows, chance, strict=True)) + 1
        lead = [math.log(yes / no)] * len(rows)
        for vote in VOTES:
            # a labeler is taken to be right more often than not: two imagined right votes a side
            agree = {(side, truth): 1.0 + 2 * (side == truth) for side in (1, -1) for truth in (1, -1)}
            for r, p in zip(rows, chance, strict=True):
                if r[vote]:
                    agree[r[vote], 1] += r["n"] * p
                    agree[r[vote], -1] += r["n"] * (1 - p)
            for i, r in enumerate(rows):
                if side := r[vote]:
                    lead[i] += math.log(agree[side, 1] / (agree[1, 1] + agree[-1, 1])
                                        / (agree[side, -1] / (agree[1, -1] + agree[-1, -1])))
        chance = [1 / (1 + math.exp(-max(-30.0, min(30.0, x)))) for x in lead]
    return chance


def fit_span_classifier(spans: DataFrame) -> SpanClassifier:
    """Train on every run in ``spans`` (a column ``spans`` of ``candidate_spans``)."""
    runs = spans.select(F.explode("spans").alias("span")).where(F.col("span.kind") == KINDS.index(SECRET))
    names = list(span_features(F.col("span")))
    rows = [r.asDict() for r in runs.select(*(c.alias(n) for n, c in span_features(F.col("span")).items()))
            .groupBy(*names).agg(F.count("*").alias("n")).orderBy(*names).collect()]
    chance = estimate_votes(rows)
    yes = sum(r["n"] * p for r, p in zip(rows, chance, strict=True)) + 1
    no = sum(r["n"] * (1 - p) for r, p in zip(rows, chance, strict=True)) + 1
    weights: dict[str, dict[int, float]] = {}
    for name in names:
        values = sorted({r[name] for r in rows} - ({0} if name in VOTES else set()))
        sums = {v: [1.0, 1.0] for v in values}
        for r, p in zip(rows, chance, strict=True):
            if r[name] in sums:
                sums[r[name]][0] += r["n"] * p
                sums[r[name]][1] += r["n"] * (1 - p)
        weights[name] = {v: math.log(a / (yes + len(values)) / (b / (no + len(values)))) for v, (a, b) in sums.items()}
    return SpanClassifier(math.log(yes / no), weights)


def accepted_spans(spans: Column, classifier: SpanClassifier) -> Column:
    """Exact spans, and the runs that ``classifier`` accepts and that lie outside all exact ones."""
    secret = KINDS.index(SECRET)
    exact = F.filter(spans, lambda s: s["kind"] != secret)
    return F.filter(spans, lambda s: (s["kind"] != secret) | (
        classifier.accepts(s) & ~F.exists(exact, lambda e: (e["start"] < s["end"]) & (s["start"] < e["end"]))))


def _count(spans: Column, kind: str) -> Column:
    # the function must take one argument: a second one would be given the span's position
    return F.size(F.filter(spans, lambda s: s["kind"] == KINDS.index(kind))).cast("bigint")


def _listed(spans: Column) -> Column:
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.element_at(names, s["kind"] + 1), s["start"].cast("string"), s["end"].cast("string"))), ",")


def personal_spans(docs: DataFrame) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): counts and positions of personal data and credentials.

    Columns: doc_id, n_email, n_ip, n_card, n_phone, base_sha256 (of the exact spans), spans (all) and
    n_secret. Spans read ``kind:start:end`` in code points, by start and then kind. Null and empty
    texts have none; repeated rows are answered each; an empty table gives no rows.
    """
    checkpoint_root(docs.sparkSession)
    found = docs.select("doc_id", candidate_spans(F.col("text")).alias("spans")).checkpoint()
    kept = found.select("doc_id", accepted_spans(F.col("spans"), fit_span_classifier(found)).alias("spans"))
    counts = {kind: _count(F.col("spans"), kind).alias(f"n_{kind}") for kind in KINDS}
    exact = F.filter("spans", lambda s: s["kind"] != KINDS.index(SECRET))
    return kept.select("doc_id", *(counts[k] for k in EXACT_KINDS), F.sha2(_listed(exact), 256).alias("base_sha256"),
                       _listed(F.col("spans")).alias("spans"), counts[SECRET])


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with each span in ``text`` replaced by its kind, such as ``<EMAIL>``.

    Overlapping spans become one mark, that of the first. All other columns and rows stay as they
    are; a null text stays null.
    """
    classifier = fit_span_classifier(docs.select(candidate_spans(F.col("text")).alias("spans")))
    text, names = F.col("text"), F.array(*(F.lit(f"<{k.upper()}>") for k in KINDS))

    def replace(state, span):
        mark = F.concat(F.substring(text, state["at"] + 1, span["start"] - state["at"]),
                        F.element_at(names, span["kind"] + 1))
        fresh = span["start"] >= state["at"]
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"),
                        F.when(fresh, F.concat(state["found"], F.array(mark))).otherwise(state["found"]).alias("found"))

    def masked(spans):
        parts = _collect(spans, "array<string>", lambda at, span: F.greatest(at, span["end"]), replace)
        end = F.coalesce(F.array_max(F.transform(spans, lambda s: s["end"])), F.lit(0))
        return F.concat(F.array_join(parts, ""), F.substring(text, end + 1, F.length(text)))

    return docs.withColumn("text", _let(accepted_spans(candidate_spans(text), classifier), masked))


def personal_spans_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data and credentials in every document."""
    return personal_spans(load_table(spark, tables_dir, "documents"))
