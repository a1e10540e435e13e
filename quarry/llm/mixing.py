"""Document rates that bring a corpus to chosen domain weights.

A classifier trained on the rows of known domain gives every document a soft
membership in each domain.  Each document then gets a rate, the expected
number of times it is used, such that the expected tokens of every domain,
summed over soft memberships, match their targets.  The rates solve a
nonnegative least-squares problem by projected gradient steps: a step needs
only one number per domain from the whole corpus, so the rates are never
moved.  Each task recomputes them from the few residuals seen so far.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.samples import fit_in_task
from quarry.llm.words import text_buffer
from quarry.session import job_dir

FEATURES = 4096
TEXTS_PER_DOMAIN = 500
TEXTS_AT_ONCE = 256
TOLERANCE = 1e-4


def byte_pairs(column: pa.Array) -> np.ndarray:
    """Share of each hashed byte trigram in every text, on a square-root scale."""
    data, rows = text_buffer(column)
    out = np.zeros((len(rows) - 1, FEATURES), np.float32)
    for i, (a, b) in enumerate(zip(rows[:-1], rows[1:])):
        own = data[a:b].astype(np.uint32)
        if len(own) > 2:
            value = (own[:-2] * np.uint32(961) + own[1:-1] * np.uint32(31) + own[2:]) * np.uint32(0x9E3779B1)
            out[i] = np.sqrt(np.bincount(value >> np.uint32(20), minlength=FEATURES) / len(value))
    return out


def train_domains(column: pa.Array, domain: np.ndarray, n_domains: int, steps: int = 200) -> np.ndarray:
    """Weights of a softmax regression on ``byte_pairs``; the last row is the bias."""
    parts = [slice(at, at + TEXTS_AT_ONCE) for at in range(0, len(domain), TEXTS_AT_ONCE)]
    x = np.ones((len(domain), FEATURES + 1), np.float32)
    for part in parts:
        x[part, :-1] = byte_pairs(column[part])
    target = np.eye(n_domains)[domain]
    share = 1 / np.bincount(domain, minlength=n_domains)[domain][:, None] / n_domains
    weights = np.zeros((FEATURES + 1, n_domains))
    for _ in range(steps):
        slope = 1e-4 * weights
        for part in parts:  # each is widened to double precision, which all at once would take three times the memory
            slope += x[part].T @ (share[part] * (_softmax(x[part] @ weights) - target[part]))
        weights -= 4 * slope
    return weights


def _softmax(logits: np.ndarray) -> np.ndarray:
    p = np.exp(logits - logits.max(axis=1, keepdims=True))
    return p / p.sum(axis=1, keepdims=True)


def domain_memberships(docs: DataFrame, labelled: DataFrame, id_col: str, domain_col: str) -> tuple[DataFrame, list]:
    """``docs`` with ``membership``: the probability of each domain, in the returned order."""
    names = sorted(r[0] for r in labelled.select(domain_col).distinct().dropna().collect())
    number = F.array_position(F.array(*map(F.lit, names)), F.col(domain_col)) - 1 if names else F.lit(None).cast("long")

    def fit(sample: pa.Table, sizes: dict) -> dict:
        column = sample["text"].combine_chunks()
        return {"weights": train_domains(column, np.array(sample["label"].to_pylist()), len(names)).ravel()}

    fitted, _ = fit_in_task(
        docs, labelled.select(id_col, number.alias("domain")), id_col, "domain", TEXTS_PER_DOMAIN, fit, "weights array<double>"
    )
    weights = None if fitted is None else np.array(fitted["weights"]).reshape(-1, len(names))

    @F.arrow_udf("array<double>")
    def membership(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in batches:
            parts = []
            for at in range(0, len(column), TEXTS_AT_ONCE):
                x = byte_pairs(column[at : at + TEXTS_AT_ONCE])
                parts.append(_softmax(x @ weights[:-1] + weights[-1]) if weights is not None else np.full((len(x), max(len(names), 1)), 1 / max(len(names), 1)))
            flat = np.concatenate(parts) if parts else np.zeros((0, max(len(names), 1)))
            yield pa.ListArray.from_arrays(np.arange(len(flat) + 1, dtype=np.int32) * flat.shape[1], flat.ravel())

    return docs.withColumn("membership", membership("text")), names


def _rates(membership: np.ndarray, residuals: np.ndarray, least: float) -> np.ndarray:
    """Replay the projected steps: every document started at rate 1."""
    rate = np.ones(len(membership))
    for residual in residuals:
        rate = np.maximum(least, rate - membership @ residual)
    return rate


def fit_rates(
    members: DataFrame, targets: np.ndarray, tolerance: float = TOLERANCE, keep_all: bool = False
) -> tuple[np.ndarray, np.ndarray]:
    """Residual history that defines the rates, and the domain totals they reach.

    ``members`` has ``membership`` and ``n_tokens``; ``targets`` are token
    totals.  A document's step is scaled by its length and a domain's by its
    size, which keeps the problem well conditioned whatever their spread.
    Steps go on until all totals are within ``tolerance`` of the targets or
    no longer improve, as happens for targets out of reach.

    With ``keep_all`` no rate falls below 1.  An overfull domain then cannot
    give way, so all targets rise to its level before each step.  Domains with
    a target of 0 are left as they are.
    """
    least = 1.0 if keep_all else 0.0
    fitted = (targets > 0) | (not keep_all)

    def totals(residuals: np.ndarray) -> np.ndarray:
        def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros(len(targets))
            for batch in batches:
                p = batch.column("membership").flatten().to_numpy(zero_copy_only=False).reshape(-1, len(targets))
                tokens = batch.column("n_tokens").to_numpy(zero_copy_only=False)
                total += (tokens * _rates(p, residuals, least)) @ p
            yield pa.RecordBatch.from_pydict({"domain": np.arange(len(targets)), "tokens": total})

        rows = members.select("membership", "n_tokens").mapInArrow(add_up, "domain long, tokens double")
        found = dict(map(tuple, rows.groupBy("domain").agg(F.sum("tokens")).collect()))
        return np.array([found.get(k, 0.0) for k in range(len(targets))])

    residuals = np.zeros((0, len(targets)))
    start = reached = totals(residuals)
    best = np.inf
    while True:
        if keep_all and fitted.any():
            targets = targets * max(1.0, (reached[fitted] / targets[fitted]).max())
        error = np.where(fitted, reached - targets, 0.0)
        gap = np.abs(error).max() / max(targets.sum(), 1.0)
        if gap <= tolerance or gap > 0.999 * best:
            return residuals, reached
        best = gap
        residuals = np.vstack([residuals, error / np.maximum(start, 1.0)])
        reached = totals(residuals)


def mixing_rates(
    docs: DataFrame, labelled: DataFrame, weights: dict, id_col: str = "doc_id", domain_col: str = "lang",
    keep_all: bool = False,
) -> DataFrame:
    """How often to use each document so that domains get their ``weights`` of all tokens.

    ``labelled`` has the ids and domains of documents whose domain is known.
    Domains without a weight get none.  The total is the smallest for which no
    domain has to shrink, so rates rest near 1 or above and documents are
    repeated rather than dropped.  With ``keep_all`` every rate is at least 1, in
    domains without a weight too, and the total as large as that takes.

    Returns ``docs`` with ``n_tokens`` (runs of non-blank characters),
    ``membership`` and ``rate``.  NULL texts have no tokens and do not matter to
    the totals.
    """
    folder = job_dir(docs.sparkSession, "mixing")
    slim = docs.withColumn("n_tokens", F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long"))
    found, names = domain_memberships(slim, labelled, id_col, domain_col)
    found.write.parquet(f"{folder}/members")
    members = docs.sparkSession.read.parquet(f"{folder}/members")
    if not names:
        return members.withColumn("rate", F.lit(1.0))
    share = np.array([float(weights.get(name, 0.0)) for name in names])
    now = members.select(F.posexplode("membership"), "n_tokens").groupBy("pos").agg(F.sum(F.col("col") * F.col("n_tokens")))
    size = dict(map(tuple, now.collect()))
    sizes = np.array([size.get(k) or 0.0 for k in range(len(names))])
    wanted = (share > 0) & (sizes > 0)
    scale = (sizes[wanted] / share[wanted]).max() if wanted.any() else 0.0
    residuals, _ = fit_rates(members, share * scale, keep_all=keep_all)

    @F.arrow_udf("double")
    def rate(membership: pa.Array) -> pa.Array:
        p = membership.flatten().to_numpy(zero_copy_only=False).reshape(-1, len(names))
        return pa.array(_rates(p, residuals, 1.0 if keep_all else 0.0))

    return members.withColumn("rate", rate("membership"))


def repeat_by_rate(rated: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Each row as often as its ``rate`` says; a fraction is settled by a hash of the id."""
    chance = F.pmod(F.xxhash64(F.lit("mix"), id_col), F.lit(1 << 20)) / (1 << 20)
    copies = F.floor(F.col("rate") + chance).cast("int")
    return rated.filter(copies > 0).withColumn("_copy", F.explode(F.sequence(F.lit(1), copies))).drop("_copy")
