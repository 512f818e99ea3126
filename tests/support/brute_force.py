"""Brute-force reference models that fit each group directly from its rows using a pseudo-inverse."""

from __future__ import annotations

import math
from functools import cache

import numpy as np
import pandas as pd

BASE_TERMS = [
    "intercept",
    "trend",
    "jun_shortfall",
    "temp_ja",
    "prec_ja",
    "prec_ja_pow2",
]
BASELINE_TERMS = [*BASE_TERMS, "dummy_2003"]
AUGMENTED_TERMS = [*BASELINE_TERMS, "gex_ja_min"]


def with_model_terms(rows: pd.DataFrame) -> pd.DataFrame:
    return rows.assign(intercept=1.0, prec_ja_pow2=rows.prec_ja**2).sort_values("year")


def training(
    rows: pd.DataFrame, terms: list[str] = BASELINE_TERMS, last_year: int = 2019
) -> pd.DataFrame:
    return rows[rows.year.between(1988, last_year)].dropna(
        subset=["yield_bu_acre", "prec_ja_sq", *terms]
    )


def solve_least_squares(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    return np.linalg.pinv(x, rcond=1e-14) @ y


class Distributions:
    """Student's t and F distributions from Apache Commons Math, which is bundled with Spark."""

    def __init__(self, spark) -> None:
        math3 = spark._jvm.org.apache.commons.math3
        self._beta = math3.special.Beta.regularizedBeta
        t_distribution = math3.distribution.TDistribution
        self.t_quantile = cache(
            lambda df, p=0.975: t_distribution(
                float(df), 1e-13
            ).inverseCumulativeProbability(p)
        )

    def f_tail(self, f_value: float, df_model: float, df_resid: float) -> float:
        return self._beta(
            float(df_resid / (df_resid + df_model * f_value)),
            float(df_resid / 2),
            float(df_model / 2),
        )


class OlsFit:
    """An ordinary least squares regression of yield on the given terms."""

    def __init__(self, rows: pd.DataFrame, terms: list[str]) -> None:
        self.rows = rows
        self.terms = terms
        self.n = len(rows)
        self.x = rows[terms].to_numpy(float)
        self.y = rows.yield_bu_acre.to_numpy(float)
        self.beta = solve_least_squares(self.x, self.y)
        self.coefficients = dict(zip(terms, self.beta))
        self.rank = int(np.linalg.matrix_rank(self.x))
        self.residuals = self.y - self.x @ self.beta
        self.sse, self.sst = (self.residuals**2).sum(), (
            (self.y - self.y.mean()) ** 2
        ).sum()
        self.df = self.n - self.rank

    def metrics(self, *names: str) -> dict:
        r2 = 1 - self.sse / self.sst if np.ptp(self.y) else math.nan
        r2_adj = 1 - (1 - r2) * (self.n - 1) / self.df if self.df else math.nan
        rmse = math.sqrt(self.sse / self.df) if self.df else math.nan
        all_metrics = {"n_obs": self.n, "r2": r2, "r2_adj": r2_adj, "rmse": rmse}
        return {name: all_metrics[name] for name in names or all_metrics}

    def predict(self, rows: pd.DataFrame) -> np.ndarray:
        return (rows[self.terms].to_numpy(float) * self.beta).sum(axis=1)

    def forecast_2020(self, rows: pd.DataFrame) -> float:
        return next(iter(self.predict(rows[rows.year == 2020])), math.nan)

    def backtest(self, rows: pd.DataFrame) -> dict | None:
        holdout = rows[rows.year == 2020].dropna(
            subset=["prec_ja_sq", *(t for t in self.terms if t != "dummy_2003")]
        )
        if holdout.empty:
            return None
        forecast = self.forecast_2020(holdout)
        actual = holdout.yield_bu_acre.item()
        return {
            "y2020_actual": actual,
            "y2020_forecast": forecast,
            "y2020_error": forecast - actual,
        }

    def assumed(self) -> dict:
        mean_prec = self.rows.prec_ja.mean()
        return dict(
            zip(
                BASELINE_TERMS,
                [
                    1.0,
                    self.rows.trend.max(),
                    0.0,
                    self.rows.temp_ja.mean(),
                    mean_prec,
                    mean_prec**2,
                    0.0,
                ],
            )
        )

    def at(self, values: dict) -> float:
        return sum(self.coefficients[term] * values[term] for term in self.terms)

    def scenario(self) -> list[dict]:
        values = self.assumed()
        return [
            {
                "term": term,
                "coefficient": coef,
                "assumed_value": values[term],
                "product": coef * values[term],
                "forecast": self.at(values),
            }
            for term, coef in self.coefficients.items()
        ]

    def regular(self) -> OlsFit | None:
        """Refit without the all-zero terms, returning None if the standard errors are undefined."""
        fit = OlsFit(self.rows, [term for term in self.terms if self.rows[term].any()])
        return (
            fit
            if fit.rank == len(fit.terms) and fit.df > 0 and fit.sse > 1e-16
            else None
        )

    def inference(self, distributions: Distributions) -> list[dict]:
        std_errors = np.sqrt(
            (np.linalg.pinv(self.x) ** 2).sum(axis=1) * self.sse / self.df
        )
        t_critical = distributions.t_quantile(self.df)
        return [
            {
                "term": term,
                "coefficient": coef,
                "std_error": std_error,
                "t_value": coef / std_error,
                "p_value": distributions.f_tail((coef / std_error) ** 2, 1, self.df),
                "ci_low": coef - t_critical * std_error,
                "ci_high": coef + t_critical * std_error,
            }
            for term, coef, std_error in zip(self.terms, self.beta, std_errors)
        ]

    def diagnostics(self, distributions: Distributions) -> dict:
        n_params, variance = self.rank, self.sse / self.n
        f_value = (self.sst - self.sse) / (n_params - 1) / (self.sse / self.df)
        log_likelihood = sum(
            -math.log(2 * math.pi * variance) / 2 - r * r / (2 * variance)
            for r in self.residuals
        )
        return {
            "df_model": n_params - 1,
            "df_resid": self.df,
            "f_value": f_value,
            "f_p_value": distributions.f_tail(f_value, n_params - 1, self.df),
            "log_likelihood": log_likelihood,
            "aic": 2 * n_params - 2 * log_likelihood,
            "bic": n_params * math.log(self.n) - 2 * log_likelihood,
            "condition_number": np.linalg.cond(self.x),
        }

    def residual_tests(self) -> dict:
        z_scores = self.residuals / math.sqrt(self.sse / self.n)
        skew = (z_scores**3).mean()
        kurtosis = (z_scores**4).mean()
        jarque_bera = self.n * (skew**2 / 6 + (kurtosis - 3) ** 2 / 24)
        omnibus = k_squared(self.n, skew, kurtosis) if self.n >= 8 else math.nan
        return {
            "n_obs": self.n,
            "durbin_watson": (np.diff(self.residuals) ** 2).sum() / self.sse,
            "skew": skew,
            "kurtosis": kurtosis,
            "jarque_bera": jarque_bera,
            "jarque_bera_p": math.exp(-jarque_bera / 2),
            "omnibus": omnibus,
            "omnibus_p": math.exp(-omnibus / 2),
        }


def k_squared(n: int, skew: float, kurtosis: float) -> float:
    y = skew / math.sqrt(6 * (n - 2) / ((n + 1) * (n + 3)))
    excess = (
        36 * (n - 7) * (n * n + 2 * n - 5) / ((n - 2) * (n + 5) * (n + 7) * (n + 9))
    )
    w = math.sqrt(math.sqrt(2 * excess + 4) - 1)
    u = y / math.sqrt(2 / (w * w - 1))
    z_skew = math.log(u + math.sqrt(u * u + 1)) / math.sqrt(math.log(w))

    x = (
        (kurtosis - 3 + 6 / (n + 1))
        * (n + 1)
        * math.sqrt((n + 3) * (n + 5) / (24 * n * (n - 2) * (n - 3)))
    )
    g = (
        math.sqrt(216 * (n + 3) * (n + 5) / (n * (n - 2) * (n - 3)))
        * (n * n - 5 * n + 2)
        / ((n + 7) * (n + 9))
    )
    a = 6 + 16 / g**2 + 8 * math.sqrt(g * g + 4) / g**2
    z_kurtosis = math.sqrt(4.5 * a) * (
        1 - 2 / (9 * a) - math.cbrt((1 - 2 / a) / (1 + x * math.sqrt(2 / (a - 4))))
    )
    return z_skew**2 + z_kurtosis**2


def fit_by_group(
    table: pd.DataFrame, key: str, terms: list[str] = BASELINE_TERMS, min_obs: int = 1
):
    """Generate (key value, all rows, fit) for each group with at least `min_obs` training rows."""
    for key_value, rows in with_model_terms(table).groupby(key):
        train_rows = training(rows, terms)
        if len(train_rows) >= min_obs:
            yield key_value, rows, OlsFit(train_rows, terms)


def rolling_backtest(table: pd.DataFrame, key: str, terms: list[str] = BASELINE_TERMS):
    """Generate each group's forecasts for 2010 to 2024, refitting on an expanding window of prior years."""
    for key_value, rows in with_model_terms(table).groupby(key):
        train_rows = training(rows, terms, last_year=2023)
        for row in (
            rows[rows.year.between(2010, 2024)].dropna(subset=terms).to_dict("records")
        ):
            history = train_rows[train_rows.year < row["year"]]
            if len(history) >= 15:
                forecast = OlsFit(history, terms).at(row)
                actual = row["yield_bu_acre"]
                result = {
                    "forecast": forecast,
                    "actual": actual,
                    "error": forecast - actual,
                }
                yield {
                    key: key_value,
                    "year": row["year"],
                    "n_obs": len(history),
                    **result,
                }
