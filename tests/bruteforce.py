"""Plain pandas versions of the selection jobs, row by row, to check the Spark jobs against."""

import re

import numpy as np
import pandas as pd

WINE_MEASUREMENTS = ["fixed_acidity", "volatile_acidity", "citric_acid", "residual_sugar", "chlorides",
                     "free_sulfur_dioxide", "total_sulfur_dioxide", "density", "ph", "sulphates", "alcohol"]
CREDIT_COLUMNS = ["LIMIT_BAL", "SEX", "EDUCATION", "MARRIAGE", "AGE", "PAY_0", "PAY_2", "PAY_3", "PAY_4", "PAY_5",
                  "PAY_6", "BILL_AMT1", "BILL_AMT2", "BILL_AMT3", "BILL_AMT4", "BILL_AMT5", "BILL_AMT6",
                  "PAY_AMT1", "PAY_AMT2", "PAY_AMT3", "PAY_AMT4", "PAY_AMT5", "PAY_AMT6", "DEFAULT_NEXT_MONTH"]
NUMBER = re.compile(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$")


def H(s):
    p = s.value_counts(normalize=True).values
    return float(-(p * np.log2(p + 1e-12)).sum())


def gain_ratio(bins, y):
    ok = bins.notna()
    b, yy = bins[ok].astype(np.int64), y[ok]
    if b.nunique() <= 1:
        return 0.0
    cond = sum((b == v).mean() * H(yy[b == v]) for v in b.unique())
    return (H(yy) - cond) / H(b)


def rank_bins(x, q):
    ok = x.notna()
    n = int(ok.sum())
    out = pd.Series(np.nan, index=x.index)
    if n > 1:
        r = x[ok].rank(method="first").astype(np.int64)
        out[ok] = np.maximum(0, ((r - 1) * q + n - 2) // (n - 1) - 1)
    return out


def prune(df, candidates, threshold):
    dropped = []
    for j, b in enumerate(candidates):
        for a in candidates[:j]:
            sub = df[[a, b]].dropna().astype(float)
            if len(sub) < 2 or sub[a].nunique() < 2 or sub[b].nunique() < 2:
                continue
            if abs(np.corrcoef(sub[a], sub[b])[0, 1]) > threshold:
                dropped.append(b)
                break
    return dropped


def wine_rows(data_dir):
    red = pd.read_parquet(f"{data_dir}/wine_red.parquet").assign(color=0)
    white = pd.read_parquet(f"{data_dir}/wine_white.parquet").assign(color=1)
    df = pd.concat([red.sort_values("line_no"), white.sort_values("line_no")], ignore_index=True)
    for c in WINE_MEASUREMENTS:
        df[c] = df[c].astype(float)
    return df


def wine_ranking(data_dir, top_k=5):
    df = wine_rows(data_dir).drop_duplicates(subset=["color", *WINE_MEASUREMENTS, "quality"], keep="first")
    df = df.reset_index(drop=True)
    q = df["quality"]
    cls = pd.Series(np.where(q <= 4, 0, np.where(q <= 6, 1, 2)), index=df.index)
    cls[q.isna()] = 2
    candidates = [*WINE_MEASUREMENTS, "quality", "color"]
    dropped = prune(df, candidates, 0.85)
    scores = {c: gain_ratio(rank_bins(df[c], 4), cls) for c in candidates if c not in dropped and c != "quality"}
    order = sorted(scores, key=lambda c: (-scores[c], candidates.index(c)))
    return {c: (scores[c], i + 1, i < top_k) for i, c in enumerate(order)}, dropped


def parse(v):
    if v is None:
        return np.nan
    v = v.strip(" ")
    return float(v) if NUMBER.match(v) else np.nan


def credit_clean(data_dir):
    raw = pd.read_parquet(f"{data_dir}/credit_raw.parquet").drop(columns=["_c0"])
    header = raw.apply(lambda col: col.str.lower().isin(["limit_bal", "default payment next month"])).any(axis=1)
    raw = raw[~header].reset_index(drop=True)
    raw.columns = CREDIT_COLUMNS
    df = raw.apply(lambda col: col.map(parse))
    df = df.drop_duplicates(keep="first").dropna().reset_index(drop=True)
    counts = df.SEX.value_counts()
    mode = min(counts[counts == counts.max()].index)
    df.loc[~df.SEX.isin([1, 2]), "SEX"] = mode
    df.loc[~df.EDUCATION.isin([1, 2, 3, 4]), "EDUCATION"] = 4
    df.loc[~df.MARRIAGE.isin([1, 2, 3]), "MARRIAGE"] = 3
    return df


def credit_ranking(data_dir, top_k=15):
    df = credit_clean(data_dir)
    features = CREDIT_COLUMNS[:-1]
    dropped = prune(df, features, 0.90)
    y = df.DEFAULT_NEXT_MONTH
    scores = {}
    for c in features:
        if c in dropped:
            continue
        x = df[c]
        bins = np.trunc(x) if x.nunique() <= 5 else rank_bins(x, 5)
        scores[c] = gain_ratio(pd.Series(bins, index=x.index), y)
    order = sorted(scores, key=lambda c: (-scores[c], features.index(c)))
    return {c: (scores[c], i + 1, i < top_k) for i, c in enumerate(order)}, dropped
