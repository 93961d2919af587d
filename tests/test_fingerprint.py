"""The dataset fingerprint hashes an exact CSV text of the first labelled rows."""

import hashlib
from decimal import Decimal

from riskframe import presets as P
from riskframe.operators.profile import dataset_fingerprint, training_data_hash


def _plain(x):
    if x is None:
        return ""
    if isinstance(x, int):
        return str(x)
    text = format(Decimal(repr(x)), "f")
    return text if "." in text else text + ".0"


def test_fingerprint_text(spark):
    cols = list(P.LABELLED_COLUMNS)
    base = dict.fromkeys(cols)
    rows = []
    for seqn, label, age, bmi in [(3, 1, 51.0, 1e7), (1, 0, 0.5, None), (2, None, 40.0, 1e-5),
                                  (4, 0, 61.25, 22.4)]:
        r = dict(base, seqn=seqn, masld_usfli_label=label, age_years=age, bmi=bmi)
        rows.append(tuple(r[c] for c in cols))
    schema = ", ".join(f"{c} {'long' if c == 'seqn' else 'int' if c == P.LABEL else 'double'}"
                       for c in cols)
    df = spark.createDataFrame(rows, schema)
    got = dataset_fingerprint(df, n_rows=2).collect()[0]
    labelled = sorted((r for r in rows if r[cols.index(P.LABEL)] is not None), key=lambda r: r[0])[:2]
    text = ",".join(P.FINGERPRINT_COLUMNS) + "\n" + "".join(
        ",".join(_plain(r[cols.index(c)]) for c in P.FINGERPRINT_COLUMNS) + "\n" for r in labelled)
    assert got.rows_hashed == 2
    assert got.fingerprint == hashlib.sha256(text.encode()).hexdigest()[:12]
    assert "10000000.0" in text


def test_columns_of_a_hash_share_one_expression(spark):
    def size(n):
        df = spark.createDataFrame([], ", ".join(["k long", f"{P.LABEL} int", *(f"c{i} double" for i in range(n))]))
        hashed = training_data_hash(df, [f"c{i}" for i in range(n)])
        return hashed._jdf.queryExecution().analyzed().toString().count("^-")

    assert size(12) == size(1)
