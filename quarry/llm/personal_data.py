"""Find personal data in texts with voting labelers, in Spark SQL alone.

Addresses, IPs, card and phone numbers have patterns and checks of their own.
Access keys and passwords do not: any long token of letters and digits may be
one.  Three labelers vote on each such token: a pattern of known key formats,
a list of credential words beside it, and the punctuation around it.  No votes
are labelled, so expectation-maximisation over the counts of each vote
combination estimates how reliable every labeler is.  The resulting beliefs
train a naive Bayes classifier on votes, length and spelling of a token, which
decides; it can accept a token that no labeler knew and reject a voted one.
"""

from __future__ import annotations

from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.session import job_dir

# A match starts where the last one ended or where no shorter start was
# possible, so runs of letters cost one attempt, not one per letter.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
NEEDS = {"email": "@", "ip": "[0-9]\\.[0-9]", "card": "[0-9][ -]?[0-9]", "phone": "\\+[0-9]"}
TOKEN = r"(?<![A-Za-z0-9])(?=[A-Za-z]*+[0-9])[A-Za-z0-9]{10,}+"
CREDENTIAL_WORDS = ["password", "passwd", "pwd", "secret", "token", "api_key", "apikey", "access_key", "key", "auth"]
KEY_FORMATS = r"^(AKIA[A-Z0-9]{12,}|gh[pousr][A-Za-z0-9]{30,}|[0-9a-f]{16,}|sk[A-Za-z0-9]{20,})$"
LABELERS = ("by_format", "by_word", "by_context")
FEATURES = (*LABELERS, "length", "spelling")


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def _valid(kind: str, text: Column) -> Column:
    if kind == "ip":
        return F.forall(F.split(text, "\\."), lambda part: part.cast("double") <= 255)
    if kind == "card":
        return F.length(_digits(text)).between(16, 19) & F.call_function("luhn_check", _digits(text))
    if kind == "phone":
        return F.length(_digits(text)).between(8, 15)
    return F.lit(True)


def matches(text: str, pattern: str, needs: str) -> Column:
    """All matches as ``(start, end, found, before)``; offsets in characters, end exclusive.

    The text between matches gives their positions: Spark returns the matches
    themselves without any.
    """
    quoted = pattern.replace("\\", "\\\\").replace("'", "\\'")
    needed = needs.replace("\\", "\\\\")
    return F.expr(f"""
        if({text} RLIKE '{needed}', aggregate(
            zip_with(regexp_extract_all({text}, '{quoted}', 0), split({text}, '{quoted}'), (f, b) -> struct(f AS found, b AS before)),
            struct(0 AS upto, CAST(array() AS array<struct<start: int, end: int, found: string, before: string>>) AS spans),
            (done, m) -> struct(
                done.upto + length(m.before) + coalesce(length(m.found), 0) AS upto,
                if(m.found IS NULL, done.spans, concat(done.spans, array(struct(
                    done.upto + length(m.before) AS start,
                    done.upto + length(m.before) + length(m.found) AS end,
                    m.found AS found,
                    right(m.before, 24) AS before)))) AS spans),
            done -> done.spans
        ), array())""")


def _checked(kind: str) -> Column:
    return F.filter(matches("text", PATTERNS[kind], NEEDS[kind]), lambda s: _valid(kind, s["found"]))


def _spans(kind: str, found: Column) -> Column:
    return F.transform(found, lambda s: F.struct(F.lit(kind).alias("kind"), s["start"].alias("start"), s["end"].alias("end")))


def _votes(span: Column) -> Column:
    """What the labelers and the token's own look say about a candidate."""
    token, before = span["found"], F.lower(span["before"])
    words = "|".join(CREDENTIAL_WORDS)
    return F.struct(
        span["start"].alias("start"),
        span["end"].alias("end"),
        token.rlike(KEY_FORMATS).cast("int").alias("by_format"),
        before.rlike(f"(^|[^a-z])({words})[^a-z0-9]{{0,3}}$").cast("int").alias("by_word"),
        before.rlike("[=:\"']$").cast("int").alias("by_context"),
        F.when(F.length(token) < 16, 0).when(F.length(token) < 28, 1).otherwise(2).alias("length"),
        F.when(token.rlike("^[A-Z0-9]+$"), 0)
        .when(token.rlike("^[A-Z]?[a-z]+[0-9]+$"), 1)
        .when(token.rlike("^[a-z0-9]+$"), 2)
        .otherwise(3)
        .alias("spelling"),
    )


def labeler_beliefs(votes: dict[tuple, int], rounds: int = 200) -> dict[tuple, float]:
    """Probability that a candidate with each vote combination is real.

    Expectation-maximisation with one hit rate and one false-alarm rate per
    labeler, started from the belief that labelers are right more often than
    not; one made-up vote on each side keeps rates away from 0 and 1.
    """
    share, hit, false_alarm = 0.5, [0.7] * len(LABELERS), [0.1] * len(LABELERS)
    belief: dict[tuple, float] = {}
    for _ in range(rounds):
        for vote in votes:
            yes, no = share, 1 - share
            for v, h, f in zip(vote, hit, false_alarm):
                yes *= h if v else 1 - h
                no *= f if v else 1 - f
            belief[vote] = yes / (yes + no)
        real = sum(belief[v] * n for v, n in votes.items())
        total = sum(votes.values())
        share = (real + 1) / (total + 2)
        for k in range(len(LABELERS)):
            hit[k] = (sum(belief[v] * n for v, n in votes.items() if v[k]) + 1) / (real + 2)
            false_alarm[k] = (sum((1 - belief[v]) * n for v, n in votes.items() if v[k]) + 1) / (total - real + 2)
    return belief


def span_classifier(cells: dict[tuple, int]) -> dict[str, dict[int, float]]:
    """Naive Bayes log-odds of each feature value, trained on the labelers' beliefs."""
    votes: dict[tuple, int] = {}
    for cell, n in cells.items():
        votes[cell[: len(LABELERS)]] = votes.get(cell[: len(LABELERS)], 0) + n
    belief = labeler_beliefs(votes)
    real = sum(belief[c[: len(LABELERS)]] * n for c, n in cells.items())
    other = sum(cells.values()) - real
    odds = {"prior": {0: log((real + 1) / (other + 1))}}
    for k, feature in enumerate(FEATURES):
        odds[feature] = {}
        for value in {c[k] for c in cells}:
            yes = sum(belief[c[: len(LABELERS)]] * n for c, n in cells.items() if c[k] == value)
            no = sum(n for c, n in cells.items() if c[k] == value) - yes
            odds[feature][value] = log((yes + 1) / (real + 2)) - log((no + 1) / (other + 2))
    return odds


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Spans of personal data in every text: ``(id, spans)``, one row per input row.

    ``spans`` are ``(kind, start, end)`` in characters, end exclusive, ordered
    by kind (email, ip, card, phone, secret) and start.  A NULL text has none.
    Kinds may overlap each other.  Other columns are ignored.
    """
    folder = job_dir(docs.sparkSession, "personal_data")
    slim = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    found = slim.select(
        "id",
        *(_spans(kind, _checked(kind)).alias(kind) for kind in PATTERNS),
        F.transform(
            F.filter(matches("text", TOKEN, "[0-9]"), lambda s: s["found"].rlike("[A-Za-z]")), _votes
        ).alias("candidates"),
    )
    found.write.parquet(f"{folder}/found")
    found = docs.sparkSession.read.parquet(f"{folder}/found")
    cells = found.select(F.explode("candidates").alias("c")).groupBy(*(F.col(f"c.{x}") for x in FEATURES)).count()
    odds = span_classifier({tuple(r)[:-1]: r["count"] for r in cells.collect()})

    def accepted(span: Column) -> Column:
        total = F.lit(odds["prior"][0])
        for feature in FEATURES:
            for value, weight in sorted(odds[feature].items()):
                total = total + F.when(span[feature] == value, weight).otherwise(0.0)
        return total > 0

    secrets = _spans("secret", F.filter("candidates", accepted))
    return found.select("id", F.concat(*PATTERNS, secrets).alias("spans"))
