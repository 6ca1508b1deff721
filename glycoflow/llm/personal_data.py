"""Personal data in text: exact patterns plus spans accepted by a learned vote.

Matches of the exact patterns (``KINDS``) are always reported. Looser forms,
such as a phone number without a country code, are candidates. Three
labelers vote on every span for or against personal data, or abstain: the
form of the match, a gazetteer (issuer numbers, mail providers, reserved
addresses), and the words in front of it. Expectation-maximisation estimates
from the votes alone how reliable each labeler is for each kind. Its
probabilities then train a logistic classifier on votes and form, which
decides on the candidates.

Both models see spans only as counts per combination of votes and features,
a table whose size doesn't depend on the text, so everything else is one pass
of column expressions over the documents.
"""

from __future__ import annotations

from math import exp

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from glycoflow.llm import spans

KINDS = ["email", "ip", "card", "phone"]
NAME, HOST = "[A-Za-z0-9._%+-]", "[A-Za-z0-9-]"
# A match starts where the last one ended or at the start of a run, which keeps the search linear in the text.
EMAIL = rf"(?:\G|(?<!{NAME})){NAME}++@{HOST}++(?:\.{HOST}++)++"
IP = r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
OCTETS = r"^0*(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])(?:\.0*(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])){3}$"

# Looser forms: a spelled-out address, and a national phone number.
SPELLED_EMAIL = rf"(?<!{NAME}){NAME}++ ?[(\[]at[)\]] ?{HOST}++(?: ?(?:\.|[(\[]dot[)\]]) ?{HOST}++)++"
NATIONAL_PHONE = r"(?<![0-9+.()-])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9])"

KNOWN = {
    "email": r"@(?:gmail|yahoo|hotmail|outlook|icloud|proton)\.|\.(?:com|org|net|edu|gov|de|fr|es|uk)$",
    "ip": r"^(?!0\.|127\.|255\.)",
    "card": r"^(?:4|5[1-5]|2[2-7]|3[47]|6011|65)",
    "phone": r"^\+(?:1|33|34|44|49)\b|^\(?[2-9]",
}
UNLIKELY = {"email": r"@(?:localhost|test)\b", "ip": r"^(?:0\.|127\.|255\.)", "card": r"^0", "phone": r"^\(?[01]"}
CONTEXT = {"email": "mail|contact|write|reach", "ip": r"\bip\b|address|host|login", "card": "card|visa|paid|payment",
           "phone": "phone|tel|call|mobile|fax|cell"}
AGAINST = r"version|release|isbn|order|invoice|serial|build|section"
BEFORE = 30


def _luhn(digits: Column) -> Column:
    """Whether the check digit fits: every second digit from the right counts double."""
    def add(total: Column, i: Column) -> Column:
        d = F.substring(digits, -i, F.lit(1)).cast("int") * F.when(i % 2 == 0, 2).otherwise(1)
        return total + F.when(d > 9, d - 9).otherwise(d)
    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0


def exact_spans(text: Column) -> Column:
    """Matches of the four exact patterns that pass their checks, kind by kind."""
    digits = lambda s: F.regexp_replace(s["value"], "[^0-9]", "")
    sized = lambda s, low, high: F.length(digits(s)).between(low, high)
    has_digit = text.rlike("[0-9]")
    return F.concat(
        spans.find_spans(text, EMAIL, "email", text.contains("@")),
        F.filter(spans.find_spans(text, IP, "ip", has_digit), lambda s: s["value"].rlike(OCTETS)),
        F.filter(spans.find_spans(text, CARD, "card", has_digit), lambda s: F.when(sized(s, 13, 19), _luhn(digits(s))).otherwise(False)),
        F.filter(spans.find_spans(text, PHONE, "phone", text.contains("+")), lambda s: sized(s, 9, 15)))


def loose_spans(text: Column) -> Column:
    spelled = text.contains("(at)") | text.contains("[at]")
    return F.concat(spans.find_spans(text, SPELLED_EMAIL, "email", spelled),
                    spans.find_spans(text, NATIONAL_PHONE, "phone", text.rlike(r"[0-9]{3}[ .-][0-9]{4}")))


def _choice(kind: Column, patterns: dict[str, str], text: Column) -> Column:
    found = F.lit(False)
    for name, pattern in patterns.items():
        found = F.when(kind == name, text.rlike(f"(?i){pattern}")).otherwise(found)
    return found


def _described(text: Column, found: Column, exact: bool) -> Column:
    """Spans with the three votes (1, 0 or -1) and the features of the classifier."""
    def describe(s: Column) -> Column:
        ahead = F.substring(text, F.greatest(F.lit(1), s["start"] - BEFORE + 1), F.least(s["start"], F.lit(BEFORE)))
        vote = lambda yes, no: F.when(no, -1).when(yes, 1).otherwise(0)
        return F.struct(
            s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"), s["value"].alias("value"),
            F.lit(exact).alias("exact"), F.lit(1 if exact else 0).alias("form"),
            vote(_choice(s["kind"], KNOWN, s["value"]), _choice(s["kind"], UNLIKELY, s["value"])).alias("known"),
            vote(_choice(s["kind"], CONTEXT, ahead), ahead.rlike(f"(?i){AGAINST}")).alias("context"),
            s["value"].rlike(r"[ ()\[\]]").alias("spaced"))
    return F.transform(found, describe)


VOTES = ["form", "known", "context"]


def reliabilities(counts: list[dict], passes: int = 30) -> list[float]:
    """Probability that the spans of each row of ``counts`` are personal data.

    Rows have ``kind``, ``n`` and the votes. Every labeler has, per kind and
    truth, its own distribution of votes, estimated together with the share of
    true spans; the start is the majority of the votes.
    """
    truth = [min(0.95, max(0.05, 0.5 + 0.2 * sum(r[v] for v in VOTES))) for r in counts]
    for _ in range(passes):
        share: dict = {}
        for r, p in zip(counts, truth):
            for y, q in ((1, p), (0, 1 - p)):
                share[r["kind"], y] = share.get((r["kind"], y), 1) + q * r["n"]
                for v in VOTES:
                    share[r["kind"], y, v, r[v]] = share.get((r["kind"], y, v, r[v]), 1) + q * r["n"]
        odds = []
        for r in counts:
            like = {y: share[r["kind"], y] for y in (0, 1)}
            for y in like:
                for v in VOTES:
                    like[y] *= share[r["kind"], y, v, r[v]] / (share[r["kind"], y] + 2)
            odds.append(like[1] / (like[0] + like[1]))
        truth = odds
    return truth


FEATURES = [*VOTES, "spaced"]


def span_classifier(counts: list[dict], truth: list[float], steps: int = 400) -> list[float]:
    """Logistic weights (the constant first) fitted to the estimated truth of the counted spans."""
    weights, total = [0.0] * (len(FEATURES) + 1), sum(r["n"] for r in counts) or 1
    for _ in range(steps):
        slope = [0.01 * w for w in weights]
        for r, y in zip(counts, truth):
            x = [1.0, *(float(r[f]) for f in FEATURES)]
            p = 1 / (1 + exp(-sum(w * v for w, v in zip(weights, x))))
            slope = [s + (p - y) * v * r["n"] / total for s, v in zip(slope, x)]
        weights = [w - s for w, s in zip(weights, slope)]
    return weights


def find_personal_data(df: DataFrame, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """Personal data of every row: ``id_col``, ``exact`` and ``all_spans``, arrays of spans.

    ``exact`` holds the matches of the exact patterns by kind and start;
    ``all_spans`` also has the candidates that the classifier accepts. Null
    and empty texts have no spans.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    found = df.select(F.col(id_col), body.alias("body")).withColumn("exact", exact_spans(F.col("body")))
    found = found.withColumn("loose", F.filter(loose_spans(F.col("body")), lambda s: ~spans.overlaps(s, F.col("exact"))))
    found = found.select(id_col, _described(F.col("body"), F.col("exact"), True).alias("exact"),
                         _described(F.col("body"), F.col("loose"), False).alias("loose")).checkpoint()

    each = found.select(F.explode(F.concat("exact", "loose")).alias("s")).select("s.*")
    counts = [r.asDict() for r in each.groupBy("kind", *FEATURES).agg(F.count("*").alias("n")).collect()]
    constant, *weights = span_classifier(counts, reliabilities(counts))
    odds = lambda s: sum((w * s[f].cast("double") for w, f in zip(weights, FEATURES)), F.lit(constant))
    accepted = F.filter("loose", lambda s: odds(s) > 0)
    return found.select(id_col, spans.ordered(F.col("exact"), KINDS, by_start=False).alias("exact"),
                        spans.ordered(F.concat("exact", accepted), KINDS, by_start=False).alias("all_spans"))
