"""Inverse link functions and the normal quantile function as column expressions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import exp, when

from coppice.functions.values import as_column

LOGIT_FAMILIES = ("bernoulli", "binomial")

# Numerator and denominator coefficients, highest power first, of the three rational approximations
# to the normal quantile in Wichura (1988), "Algorithm AS 241", Applied Statistics 37.
_CENTRAL_COEFFICIENTS = (
    "2.5090809287301226727e3 3.3430575583588128105e4 6.7265770927008700853e4 4.5921953931549871457e4 "
    "1.3731693765509461125e4 1.9715909503065514427e3 1.3314166789178437745e2 3.3871328727963666080e0",
    "5.2264952788528545610e3 2.8729085735721942674e4 3.9307895800092710610e4 2.1213794301586595867e4 "
    "5.3941960214247511077e3 6.8718700749205790830e2 4.2313330701600911252e1 1e0",
)
_INTERMEDIATE_COEFFICIENTS = (
    "7.7454501427834140764e-4 2.2723844989269184583e-2 2.4178072517745061177e-1 1.2704582524523683826e0 "
    "3.6478483247632046050e0 5.7694972214606914055e0 4.6303378461565452959e0 1.4234371107496835773e0",
    "1.0507500716444168432e-9 5.4759380849953449460e-4 1.5198666563616457197e-2 1.4810397642748007459e-1 "
    "6.8976733498510000455e-1 1.6763848301838038494e0 2.0531916266377588219e0 1e0",
)
_TAIL_COEFFICIENTS = (
    "2.0103343992922881327e-7 2.7115555687434875782e-5 1.2426609473880784386e-3 2.6532189526576123093e-2 "
    "2.9656057182850489123e-1 1.7848265399172913358e0 5.4637849111641143699e0 6.6579046435011037772e0",
    "2.0442631033899397856e-15 1.4215117583164458887e-7 1.8463183175100546818e-5 7.8686913114561325910e-4 "
    "1.4875361290850614853e-2 1.3692988092273580531e-1 5.9983220655588793769e-1 1e0",
)


def logistic(eta: Column | str) -> Column:
    return 1 / (1 + exp(-as_column(eta)))


def inverse_link(family: Column | str, eta: Column | str) -> Column:
    """Return the mean on the response scale; for a hurdle model, the mean of the positive values."""
    family, eta = as_column(family), as_column(eta)
    return (
        when(family == "gaussian", eta)
        .when(family.isin(*LOGIT_FAMILIES), logistic(eta))
        .otherwise(exp(eta))
    )


def expected_response(
    family: Column | str, eta: Column | str, eta_hu: Column | str
) -> Column:
    """Return the expected response, including zeros. ``eta_hu`` is a hurdle model's log odds of zero."""
    prob_positive = when(
        as_column(family) == "hurdle_gamma", logistic(-as_column(eta_hu))
    ).otherwise(1.0)
    return inverse_link(family, eta) * prob_positive


def normal_quantile(probability: str) -> Column:
    """Return the standard normal quantile of the named column, accurate to double precision."""
    offset = f"(`{probability}` - 0.5D)"
    r = f"sqrt(-ln(least(`{probability}`, 1D - `{probability}`)))"
    return F.expr(
        f"""CASE WHEN abs({offset}) <= 0.425D
                 THEN {offset} * {_rational_function_sql(_CENTRAL_COEFFICIENTS, f"(0.180625D - {offset} * {offset})")}
                 WHEN {r} <= 5D THEN sign({offset}) * {_rational_function_sql(_INTERMEDIATE_COEFFICIENTS, f"({r} - 1.6D)")}
                 ELSE sign({offset}) * {_rational_function_sql(_TAIL_COEFFICIENTS, f"({r} - 5D)")} END"""
    )


def _rational_function_sql(polynomials: Sequence[str], x: str) -> str:
    def build_horner_sql(coefficients: str) -> str:
        expr, *remaining_coefficients = coefficients.split()
        for coefficient in remaining_coefficients:
            expr = f"({expr} * {x} + {coefficient})"
        return expr

    return " / ".join(map(build_horner_sql, polynomials))
