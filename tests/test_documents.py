"""Staged documents against JSON that plain Python writes from the same rows."""

import datetime as dt
import json
import os
from collections import Counter
from decimal import Decimal

import duckdb
import pytest

from forkyard.plans import staging

STAGED = {"order_docs": staging.stg_orders, "restaurant_docs": staging.stg_restaurants, "user_docs": staging.stg_users}


def written(value) -> str:
    """JSON text with sorted keys; amounts keep their decimals and times are text to the second."""
    if isinstance(value, dict):
        return "{" + ",".join(f"{json.dumps(key)}:{written(value[key])}" for key in sorted(value)) + "}"
    if isinstance(value, list):
        return "[" + ",".join(map(written, value)) + "]"
    if isinstance(value, Decimal):
        return str(value)
    if isinstance(value, dt.datetime):
        return f'"{value:%Y-%m-%d %H:%M:%S}"'
    return json.dumps(value, ensure_ascii=False)


def documents(data_dir, folder, feed):
    found = duckdb.execute(f"SELECT * FROM read_parquet('{os.path.join(data_dir, folder, feed)}.parquet')")
    names = [column[0] for column in found.description]
    return [dict(zip(names, row)) for row in found.fetchall()]


def test_envelope_of_every_order_document(spark, data_dir):
    want = Counter((d["_id"], written(d), d["update_ts"]) for d in documents(data_dir, "odd", "order_docs"))
    got = staging.document_envelope(spark, os.path.join(data_dir, "odd"))
    assert Counter(map(tuple, got.collect())) == want


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("feed", STAGED)
def test_latest_version_of_each_document_is_staged(spark, data_dir, folder, feed):
    latest = {}
    for d in documents(data_dir, folder, feed):
        if d["update_ts"] > staging.START_TS:
            latest.setdefault(d["_id"], {}).setdefault(d["update_ts"], set()).add(written(d))
    got = {r.object_id: r for r in STAGED[feed](spark, os.path.join(data_dir, folder)).collect()}
    assert got.keys() == latest.keys()
    for key, versions in latest.items():
        assert got[key].update_ts == max(versions) and got[key].object_value in versions[max(versions)]
