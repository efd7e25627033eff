"""Personal data in texts: e-mail addresses, IP addresses, card numbers and phone numbers.

Strict patterns with validators (Luhn's checksum, number ranges, digit counts) find the sure cases.
They miss what is written a little differently. So wide patterns also propose anything that
resembles an address or a longer number, boosted trees judge each proposal by its format and its
surroundings, and proposals above a calibrated threshold join the sure spans.

There are no labelled spans to learn from: a proposal counts as personal data in training if the
strict patterns accept it. The signs that those insist on (checksum, leading plus, @) aren't
features, so the trees learn what accepted spans look like otherwise. The threshold is the lowest at which at least MIN_PRECISION of the proposals of
held-out texts were accepted; if there is none, nothing is added.

Everything is a DataFrame expression; trained trees become nested conditions that are evaluated in
the row of their text. Null and empty texts have no spans; repeated rows get equal spans.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
#: A long run that can't match from its start can't match from inside either, hence the look-behinds.
STRICT = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: What the trees judge: the wide forms of each kind.
WIDE = {
    "email": r"(?:(?<![\w.%+-])|\G)[\w.%+-]++(?:@|\x20?[(\[]at[)\]]\x20?)[\w-]++(?:\.[\w-]++)*+",
    "ip": r"(?:(?<![0-9])|\G)[0-9]++(?:[.:][0-9]++){3,7}+",
    "card": r"(?:(?<![0-9])|\G)[0-9](?:[\x20./_-]{0,2}[0-9]){11,}+",
    "phone": r"(?:\+|\b00|\()?[0-9](?:[\x20()./-]{0,3}[0-9]){8,14}+",
}
_CONTEXT = {
    "mail": r"(?i)\b(?:e-?mail|mail|contact|write|from|to)\W*$",
    "call": r"(?i)\b(?:tel|phone|mobile|fax|call|sms)\w*\W*$",
    "card": r"(?i)\b(?:card|visa|credit|account|iban|payment)\w*\W*$",
    "host": r"(?i)\b(?:ip|host|server|address|login)\w*\W*$",
    "number": r"(?i)\b(?:no|nr|id|version|order|item|isbn|ref)\.?\W*$",
}
MAX_TRAINING_SPANS = 20_000
MIN_PRECISION = 0.98
_FOUND = "array<struct<start:bigint,end:bigint,match:string,before:string,after:string>>"


def _matches(text: Column, pattern: str) -> Column:
    """All matches with their code point ranges and up to 24 characters on either side."""
    found, gaps = F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.split(text, pattern, -1)
    parts = F.arrays_zip(found.alias("match"), gaps.alias("gap"), F.slice(gaps, 2, F.greatest(F.size(gaps), F.lit(1))).alias("next"))

    def add(done: Column, part: Column) -> Column:
        start = done["at"] + F.length(part["gap"])
        end = start + F.length(part["match"])
        span = F.array(F.struct(start.alias("start"), end.alias("end"), part["match"].alias("match"), F.right(part["gap"], F.lit(24)).alias("before"), F.left(part["next"], F.lit(24)).alias("after")))
        return F.struct(end.cast("long").alias("at"), F.concat(done["found"], span.cast(_FOUND)).alias("found")).cast(f"struct<at:bigint,found:{_FOUND}>")

    start = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast(_FOUND).alias("found")).cast(f"struct<at:bigint,found:{_FOUND}>")
    return F.aggregate(F.filter(parts, lambda p: p["match"].isNotNull()), start, add, lambda done: done["found"])


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _passes_luhn(digits: Column) -> Column:
    values = F.transform(F.split(F.reverse(digits), ""), lambda d, i: F.ascii(d) - 48 + F.when(i % 2 == 0, 0).otherwise(F.ascii(d) - 48 - F.when(d >= "5", 9).otherwise(0)))
    return F.aggregate(values, F.lit(0), lambda total, v: total + v) % 10 == 0


def _is_valid(kind: str, match: Column) -> Column:
    if kind == "email":
        return F.lit(True)
    if kind == "ip":
        parts = F.transform(F.split(match, r"\."), lambda p: F.regexp_replace(p, "^0+(?=.)", ""))
        return F.forall(parts, lambda p: (F.length(p) < 3) | ((F.length(p) == 3) & (p <= "255")))
    if kind == "card":
        return F.length(_digits(match)).between(14, 19) & _passes_luhn(_digits(match))
    return F.length(_digits(match)).between(10, 15)


def _named(kind: str, spans: Column) -> Column:
    return F.transform(spans, lambda s: F.struct(F.lit(kind).alias("kind"), s.alias("span")))


def _places(kind: str, spans: Column, accept) -> Column:
    """(start, kind number, end) of the spans that ``accept`` (kind, span) holds for."""
    chosen = F.filter(spans, lambda s: accept(kind, s))
    return F.transform(chosen, lambda s: F.struct(s["start"].alias("start"), F.lit(KINDS.index(kind)).alias("kind"), s["end"].alias("end")))


def _found_in(text: Column, patterns: dict[str, str]) -> dict[str, Column]:
    """Matches by kind; texts without a digit or an @ aren't searched."""
    sign = {"email": text.contains("@") | text.contains("at)") | text.contains("at]")}
    digit = text.rlike("[0-9]")
    return {k: F.when(sign.get(k, digit), _matches(text, p)).otherwise(F.array().cast(_FOUND)) for k, p in patterns.items()}


def _features(kind: str, span: Column) -> list[Column]:
    match, digits = span["match"], F.length(_digits(span["match"]))
    others = F.regexp_replace(match, "[0-9]", "")
    marks = [F.length(others) - F.length(F.replace(others, F.lit(c), F.lit(""))) for c in (".", "-", " ", "(", ":")]
    context = [span["before"].rlike(p).cast("int") for p in _CONTEXT.values()]
    edges = [span["before"].rlike(r"[\w.+-]$").cast("int"), span["after"].rlike(r"^[\w-]").cast("int")]
    runs = [F.length(F.regexp_extract(match, p, 0)) for p in ("^[^0-9]*[0-9]+", "[0-9]+[^0-9]*$", r"\.[A-Za-z]+$")]
    of_kind = [F.lit(int(kind == k)) for k in KINDS]
    return [x.cast("double") for x in (F.length(match), digits, *marks, *context, *edges, *runs, *of_kind)]


@dataclass
class SpanModel:
    """Trained trees with their weights, and the score that a proposal must reach."""

    trees: list[tuple[float, object]]
    threshold: float

    def accepts(self, kind: str, span: Column) -> Column:
        features = _features(kind, span)
        score = reduce(lambda total, tree: total + tree[0] * _as_condition(tree[1], features), self.trees, F.lit(0.0))
        return score >= self.threshold


def _as_condition(node: object, features: list[Column]) -> Column:
    """A tree of (feature, cut, left, right) and leaf values as an expression."""
    if not isinstance(node, tuple):
        return F.lit(node)
    feature, cut, left, right = node
    return F.when(features[feature] <= cut, _as_condition(left, features)).otherwise(_as_condition(right, features))


def _read_tree(node) -> object:
    if node.subtreeDepth() == 0:
        return float(node.prediction())
    return node.split().featureIndex(), float(node.split().threshold()), _read_tree(node.leftChild()), _read_tree(node.rightChild())


def fit(docs: DataFrame, text: str, trees: int = 12, depth: int = 4) -> SpanModel:
    """Train on at most MAX_TRAINING_SPANS proposals, the first in the order of a hash of their surroundings."""
    rows = docs.select(F.coalesce(F.col(text), F.lit("")).alias("text")).where(F.col("text").rlike("[0-9@]"))
    found = _found_in(F.col("text"), WIDE)
    proposals = rows.select(F.explode(F.concat(*(_named(k, found[k]) for k in KINDS))).alias("p")).select("p.*")
    proposals = proposals.withColumn("order", F.xxhash64("span.before", "span.match", "span.after")).orderBy("order", "kind", "span").limit(MAX_TRAINING_SPANS)
    chosen = lambda make: F.coalesce(*(F.when(F.col("kind") == k, make(k)) for k in KINDS))
    strictly = chosen(lambda k: F.col("span.match").rlike(f"^(?:{STRICT[k]})$") & _is_valid(k, F.col("span.match")))
    judged = proposals.select(F.pmod("order", F.lit(4)).alias("fold"), strictly.cast("double").alias("label"), array_to_vector(chosen(lambda k: F.array(*_features(k, F.col("span"))))).alias("features")).cache()
    counts = {(r["held_out"], r["label"]) for r in judged.groupBy((F.col("fold") == 0).alias("held_out"), "label").count().collect()}
    if len(counts) < 4:
        judged.unpersist()
        return SpanModel([], 1.0)
    model = GBTClassifier(maxIter=trees, maxDepth=depth, seed=7).fit(judged.where("fold != 0"))
    read = [(w, _read_tree(t._call_java("rootNode"))) for w, t in zip(model.treeWeights, model.trees)]
    threshold = _calibrated(model.transform(judged.where("fold = 0")))
    judged.unpersist()
    return SpanModel(read, threshold) if threshold is not None else SpanModel([], 1.0)


def _calibrated(scored: DataFrame) -> float | None:
    """The lowest margin above which at least MIN_PRECISION of the proposals are labelled 1."""
    margins = scored.select((vector_to_array("rawPrediction")[1] / 2).alias("margin"), "label")
    best, good, total = None, 0.0, 0
    for r in margins.groupBy("margin").agg(F.sum("label").alias("good"), F.count("*").alias("n")).orderBy(F.desc("margin")).collect():
        good, total = good + r["good"], total + r["n"]
        if good >= MIN_PRECISION * total:
            best = r["margin"] - 1e-9
    return best


def find(docs: DataFrame, key: str, text: str, model: SpanModel) -> DataFrame:
    """``base`` and ``added`` spans of each row, as (start, kind number, end) in the order of the text."""
    rows = docs.select(F.col(key), F.coalesce(F.col(text), F.lit("")).alias("_text"))
    strict = _found_in(F.col("_text"), STRICT)
    wide = _found_in(F.col("_text"), WIDE) if model.trees else {}
    rows = rows.select(key, *(c.alias(f"_strict_{k}") for k, c in strict.items()), *(c.alias(f"_wide_{k}") for k, c in wide.items()))

    base = [_places(k, F.col(f"_strict_{k}"), lambda kind, span: _is_valid(kind, span["match"])) for k in KINDS]
    more = [_places(k, F.col(f"_wide_{k}"), model.accepts) for k in wide]
    empty = F.array().cast("array<struct<start:bigint,kind:int,end:bigint>>")
    rows = rows.select(key, F.array_sort(F.concat(*base)).alias("base"), F.array_sort(F.concat(empty, *more)).alias("_more"))
    apart = lambda s: ~F.exists("base", lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"]))
    return rows.select(key, "base", F.filter("_more", apart).alias("added"))


def as_text(spans: Column) -> Column:
    """kind:start:end of each span, comma-joined."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def count_of(kind: str, spans: Column) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == KINDS.index(kind))).cast("long")
