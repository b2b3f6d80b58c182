"""Distribution functions as column expressions.

Tail probabilities are Pandas UDFs, applied to reduced rows (groups, pairs or tests), never to raw rows.  The
normal quantile is a plain expression, as it is needed for every row.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from . import distributions as d


def _apply(fn, *series: pd.Series) -> pd.Series:
    rows = zip(*[s.astype(float) for s in series])
    out = []
    for args in rows:
        if any(a is None or (isinstance(a, float) and math.isnan(a)) for a in args):
            out.append(float("nan"))
        else:
            out.append(fn(*args))
    return pd.Series(out, dtype=float)


@F.pandas_udf(DoubleType())
def _t_two_sided(t: pd.Series, df: pd.Series) -> pd.Series:
    return _apply(d.t_two_sided, t, df)


@F.pandas_udf(DoubleType())
def _f_sf(f: pd.Series, d1: pd.Series, d2: pd.Series) -> pd.Series:
    return _apply(d.f_sf, f, d1, d2)


@F.pandas_udf(DoubleType())
def _chi2_sf(x: pd.Series, k: pd.Series) -> pd.Series:
    return _apply(d.chi2_sf, x, k)


@F.pandas_udf(DoubleType())
def _norm_sf(z: pd.Series) -> pd.Series:
    return _apply(d.norm_sf, z)


@F.pandas_udf(DoubleType())
def _ptukey_upper(q: pd.Series, k: pd.Series, df: pd.Series) -> pd.Series:
    return _apply(lambda a, b, c: 1.0 - d.ptukey(a, int(b), c), q, k, df)


@F.pandas_udf(DoubleType())
def _qtukey(p: pd.Series, k: pd.Series, df: pd.Series) -> pd.Series:
    return _apply(lambda a, b, c: d.qtukey(a, int(b), c), p, k, df)


@F.pandas_udf(DoubleType())
def _rank_sum_exact(u: pd.Series, n1: pd.Series, n2: pd.Series) -> pd.Series:
    return _apply(lambda a, b, c: d.rank_sum_exact_p(a, int(b), int(c)), u, n1, n2)


def _nan_to_null(c: Column) -> Column:
    return F.when(~F.isnan(c), c)


def t_two_sided_p(t: Column, df: Column) -> Column:
    return _nan_to_null(_t_two_sided(t.cast("double"), df.cast("double")))


def f_upper_p(f: Column, d1: Column, d2: Column) -> Column:
    return _nan_to_null(_f_sf(f.cast("double"), d1.cast("double"), d2.cast("double")))


def chi2_upper_p(x: Column, k: Column) -> Column:
    return _nan_to_null(_chi2_sf(x.cast("double"), k.cast("double")))


# Numerator and denominator of Wichura's normal quantile (algorithm AS 241), constant term first: for the
# middle, for the tails, and for the far tails.
MIDDLE = (
    (3.3871328727963666080, 133.14166789178437745, 1971.5909503065514427, 13731.693765509461125,
     45921.953931549871457, 67265.770927008700853, 33430.575583588128105, 2509.0809287301226727),
    (1.0, 42.313330701600911252, 687.18700749205790830, 5394.1960214247511077,
     21213.794301586595867, 39307.895800092710610, 28729.085735721942674, 5226.4952788528545610),
)
TAIL = (
    (1.42343711074968357734, 4.63033784615654529590, 5.76949722146069140550, 3.64784832476320460504,
     1.27045825245236838258, 0.241780725177450611770, 0.0227238449892691845833, 7.74545014278341407640e-4),
    (1.0, 2.05319162663775882187, 1.67638483018380384940, 0.689767334985100004550,
     0.148103976427480074590, 0.0151986665636164571966, 5.47593808499534494600e-4, 1.05075007164441684324e-9),
)
FAR_TAIL = (
    (6.65790464350110377720, 5.46378491116411436990, 1.78482653991729133580, 0.296560571828504891230,
     0.0265321895265761230930, 1.24266094738807843860e-3, 2.71155556874348757815e-5, 2.01033439929228813265e-7),
    (1.0, 0.599832206555887937690, 0.136929880922735805310, 0.0148753612908506148525,
     7.86869131145613259100e-4, 1.84631831751005468180e-5, 1.42151175831644588870e-7, 2.04426310338993978564e-15),
)


def _polynomial(x: Column, terms: Sequence[float]) -> Column:
    total = F.lit(terms[-1])
    for term in reversed(terms[:-1]):
        total = total * x + term
    return total


def normal_quantile(p: Column) -> Column:
    """The standard normal quantile of ``p``; NULL outside 0 < p < 1."""
    p = p.cast("double")
    q = p - 0.5
    r = F.sqrt(-F.log(F.least(p, 1 - p)))

    def ratio(x: Column, terms: tuple[Sequence[float], Sequence[float]]) -> Column:
        return _polynomial(x, terms[0]) / _polynomial(x, terms[1])

    tail = F.when(r <= 5, ratio(r - 1.6, TAIL)).otherwise(ratio(r - 5, FAR_TAIL))
    return F.when(F.abs(q) <= 0.425, q * ratio(0.180625 - q * q, MIDDLE)).when((p > 0) & (p < 1), F.signum(q) * tail)


def normal_upper_p(z: Column) -> Column:
    return _nan_to_null(_norm_sf(z.cast("double")))


def tukey_upper_p(q: Column, k: Column, df: Column) -> Column:
    return _nan_to_null(_ptukey_upper(q.cast("double"), k.cast("double"), df.cast("double")))


def tukey_quantile(p: Column, k: Column, df: Column) -> Column:
    return _nan_to_null(_qtukey(p.cast("double"), k.cast("double"), df.cast("double")))


def rank_sum_exact_p(u: Column, n1: Column, n2: Column) -> Column:
    return _nan_to_null(_rank_sum_exact(u.cast("double"), n1.cast("double"), n2.cast("double")))
