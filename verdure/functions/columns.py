"""Column expressions for class scores, labels and seeded draws.

All of these are built-in Spark expressions, so they stay inside whole-stage
code generation.  Score vectors are small (one value per class), so the
arithmetic is unrolled into scalar expressions rather than interpreted
higher-order functions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from verdure.classes import CLASS_NAMES, NUM_CLASSES

POS_INF = float("inf")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_id(c) -> Column:
    """Strip surrounding spaces and tabs from an id; inner characters stay."""
    return F.regexp_replace(_col(c), r"^[ \t]+|[ \t]+$", "")


def uniform_draw(*parts) -> Column:
    """Seeded uniform number in [0, 1) from the MD5 of the joined text.

    The first 8 hex digits of ``md5(concat(parts))`` are read as an unsigned
    32-bit integer and divided by 2**32.  The draw depends only on its inputs,
    so it is stable across retries, repartitioning and engines.
    """
    text = F.concat(*[p if isinstance(p, Column) else F.lit(str(p)) for p in parts])
    return hash_uint32(text) / F.lit(4294967296.0)


def hash_uint32(text: Column) -> Column:
    """First 8 hex digits of the MD5 of ``text`` as an unsigned integer."""
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")


def elements(c, k: int = NUM_CLASSES) -> list[Column]:
    """The first ``k`` elements of an array column as separate columns."""
    arr = _col(c)
    return [F.get(arr, F.lit(i)) for i in range(k)]


def is_finite(x: Column) -> Column:
    """True for a non-null, non-NaN, non-infinite double."""
    return x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(POS_INF))


def usable_vector(c, k: int = NUM_CLASSES) -> Column:
    """True when the array is non-null, has ``k`` elements, all finite."""
    arr = _col(c)
    cond = arr.isNotNull() & (F.size(arr) == k)
    for x in elements(arr, k):
        cond = cond & is_finite(x)
    return F.coalesce(cond, F.lit(False))


def all_finite(c) -> Column:
    """True when a non-null array of any length holds only finite values."""
    arr = _col(c)
    return F.coalesce(
        arr.isNotNull() & F.forall(arr, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(POS_INF))),
        F.lit(False),
    )


def row_max(xs: Sequence[Column]) -> Column:
    return F.greatest(*xs)


def first_argmax(c, k: int = NUM_CLASSES) -> Column:
    """0-based position of the first maximum; ties go to the lowest class."""
    xs = elements(c, k)
    expr = F.lit(k - 1)
    for i in range(k - 2, -1, -1):
        later = xs[i + 1:]
        earlier = xs[:i]
        cond = F.lit(True)
        for e in earlier:
            cond = cond & (xs[i] > e)
        for l in later:
            cond = cond & (xs[i] >= l)
        expr = F.when(cond, F.lit(i)).otherwise(expr)
    # Class 0 only needs to be >= all others; the loop above covers it.
    return expr.cast("int")


def log_sum_exp(xs: Sequence[Column]) -> tuple[Column, Column]:
    """(max, ln sum exp(x - max)) for a list of scalar columns."""
    m = row_max(xs)
    s = sum((F.exp(x - m) for x in xs[1:]), F.exp(xs[0] - m))
    return m, F.log(s)


def softmax_cols(c, k: int = NUM_CLASSES) -> list[Column]:
    """Numerically stable softmax, one column per class."""
    xs = elements(c, k)
    m = row_max(xs)
    exps = [F.exp(x - m) for x in xs]
    total = sum(exps[1:], exps[0])
    return [e / total for e in exps]


def softmax(c, k: int = NUM_CLASSES) -> Column:
    """Softmax of a score array, as an array of doubles."""
    return F.array(*softmax_cols(c, k))


def log_softmax_cols(c, k: int = NUM_CLASSES) -> list[Column]:
    """z - max z - ln sum exp(z - max z), one column per class."""
    xs = elements(c, k)
    m, lse = log_sum_exp(xs)
    return [x - m - lse for x in xs]


def log_softmax(c, k: int = NUM_CLASSES) -> Column:
    return F.array(*log_softmax_cols(c, k))


def pick(values: Sequence[Column], index: Column) -> Column:
    """values[index] for a small list of scalar columns."""
    expr = F.lit(None).cast("double")
    for i in range(len(values) - 1, -1, -1):
        expr = F.when(index == i, values[i]).otherwise(expr)
    return expr


def cross_entropy(logits, label, k: int = NUM_CLASSES) -> Column:
    """-ln softmax(logits)[label]."""
    return -pick(log_softmax_cols(logits, k), _col(label))


def smoothed_cross_entropy(logits, label, eps, k: int = NUM_CLASSES) -> Column:
    """eps * mean_k(-ln p_k) + (1 - eps) * (-ln p[label]).

    The mean covers all classes, the true one included; eps = 0 gives the
    plain cross-entropy.
    """
    logp = log_softmax_cols(logits, k)
    eps_c = eps if isinstance(eps, Column) else F.lit(float(eps))
    mean_neg = -sum(logp[1:], logp[0]) / F.lit(float(k))
    return eps_c * mean_neg + (F.lit(1.0) - eps_c) * (-pick(logp, _col(label)))


def class_name(index) -> Column:
    """Display name of a class index; null for null or out of range."""
    idx = _col(index)
    names = F.array(*[F.lit(n) for n in CLASS_NAMES])
    return F.when(idx.between(0, NUM_CLASSES - 1), F.element_at(names, idx + 1))


def one_hot(index, k: int = NUM_CLASSES) -> Column:
    """k ints, 1 at ``index`` and 0 elsewhere; null for a null index."""
    idx = _col(index)
    return F.when(idx.isNotNull(), F.array(*[(idx == i).cast("int") for i in range(k)]))


def indicator_columns(label, k: int = NUM_CLASSES) -> list[Column]:
    """The class indicator columns (named after the classes) of a label."""
    idx = _col(label)
    return [(idx == i).cast("int").alias(CLASS_NAMES[i]) for i in range(k)]

