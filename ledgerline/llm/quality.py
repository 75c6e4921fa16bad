"""Document quality from a text classifier and the record of each site.

Evidence from the text alone is uncertain for short documents.  What a host, and
a section of that host, publishes on the whole tells more.  Each document's
log odds therefore move by how far its section lies from the corpus mean.
Section means shrink toward their host's mean, and host means toward the corpus
mean, so a site with few documents has little say (hierarchical empirical Bayes).
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from ledgerline.llm.logistic import Logistic, fit_logistic
from ledgerline.llm.storage import join_small, stored
from ledgerline.llm.text import mix, parts, utf8_parts

# Byte classes whose shares describe the style of a text, in the order of the features.
BYTE_CLASSES = {
    "lower": b"abcdefghijklmnopqrstuvwxyz", "upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "digit": b"0123456789", "space": b" \t", "line": b"\n\r", "stop": b".,;:?'\"()-",
    "shout": b"!", "bar": b"|<>{}[]\\/=_~^`", "symbol": b"#$%&*+@",
}
MAX_LABELS = 20_000  # labelled rows the classifier is fitted on, chosen by hashed id
SMOOTH_BYTES = 100  # usual text that is added to each document before its shares are taken
PRIOR_DOCUMENTS = (2.0, 1000.0)  # least and greatest weight of a parent mean, in documents


class StyleModel(NamedTuple):
    """The classifier, and the usual share of each counted feature."""

    usual: np.ndarray
    logistic: Logistic

    def log_odds(self, counts: np.ndarray) -> np.ndarray:
        return self.logistic.log_odds(style_shares(counts, self.usual))


def style_counts(texts: pa.Array) -> np.ndarray:
    """Bytes of each class, words that repeat the word before, and length; null is empty."""
    table = np.zeros(256, np.uint8)
    for k, members in enumerate(BYTE_CLASSES.values(), 1):
        table[list(members)] = k
    blank = (table == 4) | (table == 5)
    codes = mix(np.arange(1, 257))
    out = np.zeros((len(texts), len(BYTE_CLASSES) + 2))
    for a, b in parts(texts):
        data, offsets = utf8_parts(texts.slice(a, b - a))
        some = np.diff(offsets) > 0
        if some.any():
            starts = offsets[:-1][some]
            kinds = table[data]
            for k in range(1, len(BYTE_CLASSES) + 1):
                out[a:b][some, k - 1] = np.add.reduceat(kinds == k, starts, dtype=np.int64)
            first = np.zeros(len(data), bool)
            first[1:] = blank[data[:-1]] & ~blank[data[1:]]
            first[starts] = True
            words = np.flatnonzero(first)
            sums = np.add.reduceat(np.where(blank[data], np.uint64(0), codes[data]), words)
            again = np.zeros(len(data), np.int64)
            again[words[1:]] = (sums[1:] == sums[:-1]) * np.diff(words)
            again[starts] = 0
            out[a:b][some, -2] = np.add.reduceat(again, starts)
        out[a:b, -1] = np.diff(offsets)
    return out


def style_shares(counts: np.ndarray, usual: np.ndarray) -> np.ndarray:
    """Roots of the shares, drawn toward the usual ones in short texts, and the log length."""
    length = counts[:, -1:]
    shares = (counts[:, :-1] + SMOOTH_BYTES * usual) / (length + SMOOTH_BYTES)
    return np.column_stack([np.sqrt(shares), np.log1p(length)])


def text_log_odds(text: Column, model: StyleModel) -> Column:
    """Log odds that a text is of good quality, judged by its style alone."""
    @F.arrow_udf("double")
    def log_odds(texts: pa.Array) -> pa.Array:
        return pa.array(model.log_odds(style_counts(texts)))

    return log_odds(text)


def fit_style_model(docs: DataFrame, labels: DataFrame, max_labels: int = MAX_LABELS) -> StyleModel:
    """Fit the classifier on at most ``max_labels`` labelled documents."""
    chosen = (labels.where("doc_id IS NOT NULL AND quality IN (0, 1)")
              .select("doc_id", "quality").orderBy(F.xxhash64("doc_id"), "quality").limit(max_labels))

    @F.arrow_udf("array<double>")
    def counts(texts: pa.Array) -> pa.Array:
        return pa.array(list(style_counts(texts)), pa.list_(pa.float64()))

    rows = (docs.select("doc_id", counts("text").alias("x"))
            .join(F.broadcast(chosen), "doc_id").select("x", "quality").toArrow())
    counts_seen = np.array(rows["x"].to_pylist(), float).reshape(-1, len(BYTE_CLASSES) + 2)
    good = rows["quality"].to_numpy().astype(float)
    plain = counts_seen[good == 1] if good.any() else counts_seen
    usual = plain[:, :-1].sum(0) / max(plain[:, -1].sum(), 1)
    return StyleModel(usual, fit_logistic(style_shares(counts_seen, usual), good))


def _strength(mean: Column, between: Column) -> Column:
    """Weight of the parent mean, in documents, from the spread of the children's means."""
    low, high = PRIOR_DOCUMENTS
    return F.greatest(F.lit(low), F.least(F.lit(high), F.coalesce(
        mean * (1 - mean) / F.nullif(between, F.lit(0.0)) - 1, F.lit(high))))


def site_shifts(scored: DataFrame) -> DataFrame:
    """Shift of the log odds for each ``host`` and ``section`` of ``scored``.

    ``scored`` has host, section and the classifier's ``log_odds`` of each document.
    """
    p = 1 / (1 + F.exp(-F.col("log_odds")))
    sections = stored(scored.groupBy("host", "section").agg(
        F.count("*").alias("n"), F.sum(p).alias("good")), "quality-sections")
    hosts = sections.groupBy("host").agg(F.sum("n").alias("host_n"), F.sum("good").alias("host_good"))
    rate, parent = F.col("host_good") / F.col("host_n"), F.col("all_good") / F.col("all_n")
    overall = sections.agg(F.sum("n").alias("all_n"), F.sum("good").alias("all_good"))
    hosts = hosts.join(F.broadcast(overall))
    spread = hosts.agg((F.sum(F.col("host_n") * (rate - parent) ** 2) / F.sum("host_n")).alias("host_var"))
    hosts = hosts.join(F.broadcast(spread)).select(
        "host", parent.alias("overall"),
        ((F.col("host_good") + _strength(parent, F.col("host_var")) * parent)
         / (F.col("host_n") + _strength(parent, F.col("host_var")))).alias("host_mean"))
    same_host = F.col("s.host").eqNullSafe(F.col("h.host"))
    both = sections.alias("s").join(hosts.alias("h"), same_host).select(
        "s.host", "section", "n", "good", "overall", "host_mean")
    own = F.col("good") / F.col("n")
    spread = both.agg((F.sum(F.col("n") * (own - F.col("host_mean")) ** 2) / F.sum("n")).alias("var"))
    weight = _strength(F.col("host_mean"), F.col("var"))
    mean = (F.col("good") + weight * F.col("host_mean")) / (F.col("n") + weight)
    bounded = lambda c: F.least(F.greatest(c, F.lit(1e-4)), F.lit(1 - 1e-4))
    logit = lambda c: F.log(bounded(c) / (1 - bounded(c)))
    return both.join(F.broadcast(spread)).select(
        "host", "section", (logit(mean) - logit(F.col("overall"))).alias("shift"))


def with_quality(docs: DataFrame, labels: DataFrame, host: Column, section: Column,
                 threshold: float = 0.5, prefix: str = "quality_",
                 max_labels: int = MAX_LABELS) -> DataFrame:
    """Add to every document its quality and whether to keep it.

    New columns, named with ``prefix``: ``text_score`` (classifier alone, 0 to 1),
    ``score`` (with the site's record) and ``keep`` (score of at least ``threshold``).
    Null or empty texts are scored like any other by their length. Null hosts and
    sections count as sites of their own. An empty table stays empty. Repeated rows
    are scored alike. Columns of ``docs`` stay as they are unless they bear one of
    the new names; then they are replaced.
    """
    model = fit_style_model(docs, labels, max_labels)
    mark = "__site_"
    odds = text_log_odds(F.col("text"), model)
    key = lambda c: F.coalesce(F.concat(F.lit("="), c.cast("string")), F.lit(""))
    site = {"host": key(host), "section": key(section)}
    scored = docs.select(*(c.alias(n) for n, c in site.items()), odds.alias("log_odds"))
    shifts = stored(site_shifts(scored), "quality-sites").select(
        F.col("host").alias(f"{mark}host"), F.col("section").alias(f"{mark}section"),
        F.col("shift").alias(f"{mark}shift"))
    marked = docs.withColumns({f"{mark}{n}": c for n, c in site.items()} | {f"{mark}odds": odds})
    joined = join_small(marked, shifts, [f"{mark}host", f"{mark}section"])
    sigmoid = lambda c: 1 / (1 + F.exp(-c))
    score = sigmoid(F.col(f"{mark}odds") + F.coalesce(F.col(f"{mark}shift"), F.lit(0.0)))
    return joined.withColumns({
        f"{prefix}text_score": sigmoid(F.col(f"{mark}odds")), f"{prefix}score": score,
        f"{prefix}keep": score >= threshold,
    }).drop(*(f"{mark}{n}" for n in ("host", "section", "odds", "shift")))
