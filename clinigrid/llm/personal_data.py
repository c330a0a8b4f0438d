"""Personal data in texts: exact formats, plus look-alikes that boosted trees select.

Strict rules find e-mail addresses, IP addresses, payment cards and phone numbers. Looser
generators then propose spans that resemble them, such as an obfuscated address or a number
in unusual groups. Gradient-boosted trees score the proposals by format and context; they
learn from proposals that hold a strict match and from those that cannot be personal: numbers
with a wrong length or checksum, dates, order numbers, data of another kind. The others are what
is looked for, so they are no examples of either. Each kind's threshold is the lowest that is
precise enough on texts held out of training.

All of it is Spark SQL on the column of texts: regular expressions and array functions in
one pass without a shuffle. The fitted trees become an expression too.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clinigrid.llm.spans import let, matches
from clinigrid.llm.words import unused
from clinigrid.session import checkpointed

KINDS = ("email", "ip", "card", "phone")
# Each begins only where a run of its characters begins or the last match ended, and never
# gives characters back: the same matches as without, in linear time.
STRICT = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# What a text must contain for a match to be possible.
LIKELY = {"email": "@", "ip": r"[0-9]\.[0-9]+\.[0-9]+\.[0-9]", "card": r"[0-9](?:[\x20-]?[0-9]){13}", "phone": r"\+[0-9]"}
OCTETS = r"^0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?:\.0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])){3}$"
AT, DOT = r"(?:@|\(at\)|\[at\])", r"(?:\.|\(dot\)|\[dot\])"
LOOSE_ADDRESS = rf"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++\x20?{AT}\x20?[A-Za-z0-9-]++(?:\x20?{DOT}\x20?[A-Za-z0-9-]++)++"
LOOSE_NUMBER = r"(?<![0-9])[+(]?[0-9](?:[\x20()./-]{0,2}[0-9]){7,}+"
# Numbers in their usual groups, wherever a longer run of digits and spaces goes on around them.
GROUPED = {
    "card": r"(?<![0-9])(?:[0-9]{14,19}|[0-9]{4}(?:[\x20-][0-9]{4}){3}|[0-9]{4}[\x20-][0-9]{6}[\x20-][0-9]{5})(?![0-9])",
    "phone": r"\+[0-9]{1,3}[\x20-]?\(?[0-9]{2,4}\)?(?:[\x20-]?[0-9]{3,4}){2}(?![0-9])",
}
HINTS = r"(?i)(?:mail|contact|phone|call|tel|fax|mobile|card|visa|account|ip|host|server|address)[^A-Za-z0-9]*$"

DATE = (r"^(?:(?:19|20)[0-9]{2}[./-][01]?[0-9][./-][0-3]?[0-9]|[0-3]?[0-9][./-][0-3]?[0-9][./-](?:19|20)[0-9]{2})(?![0-9])")
REFERENCE = (r"(?i)(?<!\bto )\b(?:order|invoice|ticket|receipt|serial|isbn|issn|sku|tracking|reference|ref|article|version)"
             r"[^A-Za-z0-9]*$")


def _digits(span: Column) -> Column:
    return F.regexp_replace(span, "[^0-9]", "")


def luhn(digits: Column) -> Column:
    """Whether the last digit is the checksum of the others."""
    def added(total: Column, i: Column, back: Column) -> Column:
        digit = F.substring(back, i, F.lit(1)).cast("int")
        return total + F.when(i % 2 == 1, digit).otherwise(2 * digit - F.when(digit > 4, 9).otherwise(0))

    return let(F.reverse(digits), lambda back: F.aggregate(
        F.sequence(F.lit(1), F.length(back)), F.lit(0), lambda total, i: added(total, i, back))) % 10 == 0


def _valid(kind: str, span: Column) -> Column:
    if kind == "ip":
        return span.rlike(OCTETS)
    if kind == "card":
        return let(_digits(span), lambda d: F.when(F.length(d).between(14, 19), luhn(d)).otherwise(False))
    return F.length(_digits(span)).between(10, 15) if kind == "phone" else F.lit(True)


def strict_spans(text: Column) -> Column:
    """Array of ``start``, ``rank`` (place in ``KINDS``), ``end`` of all spans of an exact format, in this order."""
    def of(rank: int, kind: str) -> Column:
        found = F.coalesce(matches(text, STRICT[kind], LIKELY[kind]), F.array())
        return F.transform(F.filter(found, lambda m: _valid(kind, m["span"])), lambda m: F.struct(
            m["start"].alias("start"), F.lit(rank).alias("rank"), m["end"].alias("end")))

    return F.array_sort(F.concat(*[of(rank, kind) for rank, kind in enumerate(KINDS)]))


def _holds(kind: str, span: Column) -> Column:
    """Whether a proposed span contains a strict match of a kind."""
    return F.exists(F.regexp_extract_all(span, F.lit(STRICT[kind]), F.lit(0)), lambda s: _valid(kind, s))


def _ruled_out(kind: str, m: Column) -> Column:
    """Whether a proposed span without a strict match cannot be of a kind, however it is written."""
    span = m["span"]
    if kind == "email":  # as in "2 @ 3.50"
        return ~span.rlike(r"[A-Za-z][A-Za-z0-9-]*$")
    if kind == "ip":
        return ~F.regexp_replace(span, r"\x20", "").rlike(OCTETS)
    if kind == "card":
        return ~_valid(kind, span)
    return ~_valid(kind, span) | span.rlike(DATE) | m["before"].rlike(REFERENCE) | _holds("ip", span) | _holds("card", span)


def _features(m: Column, rank: int) -> Column:
    """Numbers that describe the format and the context of a proposal, but for a leading plus:
    a number without one may be a phone number all the same."""
    span = F.ltrim(m["span"], F.lit("+"))
    groups = F.regexp_extract_all(span, F.lit("[0-9]+"), F.lit(0))
    values = [
        F.lit(rank), F.length(span), F.length(_digits(span)), F.size(groups),
        F.coalesce(F.array_max(F.transform(groups, F.length)), F.lit(0)), F.length(F.element_at(F.split(span, r"[^A-Za-z0-9]+"), -1)),
        F.regexp_count(span, F.lit(r"\.")), F.regexp_count(span, F.lit(r"[\x20()-]")), F.size(F.array_distinct(F.split(_digits(span), ""))),
        _valid("card", span).cast("int"), m["before"].rlike(r"[A-Za-z0-9]$").cast("int"), m["after"].rlike("^[A-Za-z0-9]").cast("int"), m["before"].rlike(HINTS).cast("int"),
    ]
    return F.array(*[v.cast("double") for v in values])


def proposals(text: Column) -> Column:
    """Overlapping candidates of every kind: ``start``, ``rank``, ``end``, ``features`` and
    ``label``: 1 with a strict match, 0 if ruled out, null if it may be personal data.

    A strict rule takes the longest run, so it misses two cards side by side, or a phone number before
    an address. Parts of a run that are valid in themselves are therefore proposed as well, unlabelled."""
    def proposed(pattern: str, likely: str, kinds: tuple[str, ...]) -> Column:
        return F.flatten(F.transform(F.coalesce(matches(text, pattern, likely), F.array()), lambda m: F.array(*[F.struct(
            m["start"].alias("start"), F.lit(KINDS.index(k)).alias("rank"), m["end"].alias("end"),
            F.when(_holds(k, m["span"]), 1.0).when(_ruled_out(k, m), 0.0).alias("label"), _features(m, KINDS.index(k)).alias("features")) for k in kinds])))

    def part(kind: str) -> Column:
        # Words before several numbers in a row belong to all of them.
        named = lambda m: F.trim(m["before"]) != ""
        located = let(F.coalesce(matches(text, GROUPED[kind], LIKELY[kind]), F.array()), lambda all_: F.transform(all_, lambda m, i: m.withField(
            "before", F.when(named(m), m["before"]).otherwise(F.coalesce(
                F.try_element_at(F.filter(F.slice(all_, F.lit(1), i), named), F.lit(-1))["before"], F.lit(""))))))
        found = F.filter(located, lambda m: _valid(kind, m["span"]) & ~m["before"].rlike(REFERENCE))
        return F.transform(found, lambda m: F.struct(
            m["start"].alias("start"), F.lit(KINDS.index(kind)).alias("rank"), m["end"].alias("end"),
            F.lit(None).cast("double").alias("label"), _features(m, KINDS.index(kind)).alias("features")))

    return F.concat(*map(part, GROUPED), proposed(LOOSE_ADDRESS, AT, ("email",)),
                    proposed(LOOSE_NUMBER, r"[0-9](?:[\x20()./-]{0,2}[0-9]){7}", ("ip", "card", "phone")))


@dataclass(frozen=True)
class BoostedTrees:
    """Fitted trees as nested tuples (feature, threshold, left, right) or leaf values, with the
    score that each kind must reach; kinds without one get no further spans."""

    trees: list = field(default_factory=list)
    thresholds: dict[int, float] = field(default_factory=dict)

    def score(self, features: Column) -> Column:
        def value(node) -> Column:
            if not isinstance(node, tuple):
                return F.lit(float(node))
            feature, threshold, left, right = node
            return F.when(F.get(features, F.lit(feature)) <= threshold, value(left)).otherwise(value(right))

        return 1 / (1 + F.exp(-2 * sum((value(t) for t in self.trees), F.lit(0.0))))


def _tree(node, weight: float):
    if node.subtreeDepth() == 0:
        return node.prediction() * weight
    split = node.split()
    return split.featureIndex(), split.threshold(), _tree(node.leftChild(), weight), _tree(node.rightChild(), weight)


def train_trees(docs: DataFrame, precision: float = 0.95, id_col: str = "doc_id", text_col: str = "text") -> BoostedTrees:
    """Fit on the labelled proposals in all texts.

    A quarter of the texts, chosen by a hash of the id, is held out to find, for every kind, the lowest
    score of a strict match from which on at least ``precision`` of the labelled proposals hold one, if
    as many of them do as are ruled out. So it does not matter how common either are.
    """
    rows = checkpointed(docs.select(
        (F.pmod(F.xxhash64(F.col(id_col)), F.lit(4)) == 0).alias("held_out"), F.explode(proposals(F.col(text_col))).alias("p")).select(
        "held_out", "p.rank", "p.label", "p.features").filter("label is not null"))
    train = rows.filter(~F.col("held_out")).select("label", array_to_vector("features").alias("features"))
    fitted = BoostedTrees()  # gives all the same score
    if train.select("label").distinct().count() == 2:
        model = GBTClassifier(maxIter=8, maxDepth=3, stepSize=0.3, maxBins=32, seed=7).fit(train)
        fitted = BoostedTrees([_tree(t._call_java("rootNode"), w) for t, w in zip(model.trees, model.treeWeights)])
    scores = rows.filter("held_out").select("rank", fitted.score(F.col("features")).alias("score"), "label").groupBy(
        "rank", "score").agg(F.sum("label").alias("right"), F.sum(1 - F.col("label")).alias("wrong"))  # few different scores
    kind = Window.partitionBy("rank")
    share = lambda c: F.sum(c).over(kind.orderBy(F.desc("score"))) / F.greatest(F.sum(c).over(kind), F.lit(1.0))
    good = scores.select("rank", "score", "right", share("right").alias("found"), share("wrong").alias("mistaken")).filter(
        (F.col("right") > 0) & (F.col("found") >= precision * (F.col("found") + F.col("mistaken")))).groupBy("rank").agg(
        F.min("score")).collect()
    return BoostedTrees(fitted.trees, {r[0]: r[1] for r in good})


def further_spans(model: BoostedTrees, text: Column) -> Column:
    """Proposals that have no strict match, are not ruled out, and reach their kind's threshold."""
    if not model.thresholds:
        return F.array().cast("array<struct<start:int,rank:int,end:int>>")
    scored = F.transform(proposals(text), lambda p: F.struct(
        p["start"].alias("start"), p["rank"].alias("rank"), p["end"].alias("end"), p["label"].alias("label"),
        model.score(p["features"]).alias("score")))
    enough = lambda p: F.coalesce(*[F.when(p["rank"] == r, p["score"] >= t) for r, t in model.thresholds.items()], F.lit(False))
    return F.transform(F.filter(scored, lambda p: p["label"].isNull() & enough(p)), lambda p: F.struct(
        p["start"].alias("start"), p["rank"].alias("rank"), p["end"].alias("end")))


def _all_spans(strict: Column, more: Column) -> Column:
    """Strict spans and those further ones that overlap none of their kind, in order."""
    def new(m: Column) -> Column:
        return ~F.exists(strict, lambda s: (s["rank"] == m["rank"]) & (s["start"] < m["end"]) & (m["start"] < s["end"]))

    return F.array_sort(F.array_union(strict, F.filter(more, new)))


def find_personal_data(docs: DataFrame, model: BoostedTrees, text_col: str = "text") -> DataFrame:
    """``docs`` with ``strict`` and ``spans``: arrays of (start, rank of the kind, end).

    ``spans`` has the strict spans and the further ones. Both are empty for null texts.
    Columns of ``docs`` with these names are replaced.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    strict, more = unused(docs, "_strict"), unused(docs, "_more")
    return docs.select("*", strict_spans(text).alias(strict), further_spans(model, text).alias(more)).select(
        *[c for c in docs.columns if c not in ("strict", "spans")], F.col(strict).alias("strict"),
        _all_spans(F.col(strict), F.col(more)).alias("spans"))


def written(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    kinds = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(kinds, s["rank"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def redact(docs: DataFrame, model: BoostedTrees, text_col: str = "text") -> DataFrame:
    """``docs`` with every span of the text replaced by its kind in brackets, as in ``[email]``.

    Of overlapping spans the one that starts first names the kind. Null texts stay null.
    """
    kinds, spans = F.array(*[F.lit(f"[{k}]") for k in KINDS]), unused(docs, "_spans")
    text = F.coalesce(F.col(text_col), F.lit(""))
    found = docs.withColumn(spans, let(strict_spans(text), lambda strict: _all_spans(strict, further_spans(model, text))))
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))
    text = F.col(text_col)
    done = F.aggregate(spans, start, lambda done, s: F.when(s["start"] < done["at"], F.struct(
        F.greatest(done["at"], s["end"]).alias("at"), done["parts"].alias("parts"))).otherwise(F.struct(
            s["end"].alias("at"), F.concat(done["parts"], F.array(
                F.substring(text, done["at"] + 1, s["start"] - done["at"]), F.get(kinds, s["rank"]))).alias("parts"))),
        lambda done: F.concat(F.array_join(done["parts"], ""), F.substring(text, done["at"] + 1, F.length(text))))
    return found.withColumn(text_col, F.when(text.isNotNull(), done)).select(*docs.columns)
