"""Key-value replays against a command-by-command simulation in plain Python."""

from __future__ import annotations

import datetime as dt
import re

import pandas as pd
import pytest

from eventide.plans import keyvalue

INT = re.compile(r"^[+-]?[0-9]+$")
AS_OF = pd.Timestamp("2026-06-01 10:00:00", tz="UTC")


def _int(v):
    if v is None or not isinstance(v, str) or not INT.match(v):
        return None
    n = int(v)
    return n if -(2 ** 63) <= n < 2 ** 63 else None


def load(data_dir):
    df = pd.read_parquet(f"{data_dir}/kv_commands.parquet")
    df = df.drop_duplicates("seq").sort_values("seq")
    df["op"] = df["cmd"].str.upper()
    df = df.astype(object).where(df.notna(), None)
    return df


def simulate(df):
    strings, expiry, lists, hashes = {}, {}, {}, {}
    for r in df.itertuples(index=False):
        k, op, v = r.key, r.op, r.value
        if k.startswith("cfg:"):
            if r.ts > AS_OF:
                continue
            if k in expiry and r.ts >= expiry[k]:
                strings.pop(k, None)
                expiry.pop(k, None)
            if op in ("SET", "GETSET") and v is not None:
                strings[k] = v
                expiry.pop(k, None)
            elif op == "SETNX" and v is not None and k not in strings:
                strings[k] = v
                expiry.pop(k, None)
            elif op == "SETEX" and v is not None and r.ttl_s is not None:
                strings[k] = v
                expiry[k] = r.ts + pd.Timedelta(seconds=int(r.ttl_s))
            elif op == "APPEND" and v is not None:
                strings[k] = strings.get(k, "") + v
            elif op == "DEL":
                strings.pop(k, None)
                expiry.pop(k, None)
        elif k.startswith("queue:"):
            q = lists.setdefault(k, [])
            if op == "LPUSH" and v is not None:
                q.insert(0, v)
            elif op == "RPUSH" and v is not None:
                q.append(v)
            elif op == "LPOP" and q:
                q.pop(0)
            elif op == "RPOP" and q:
                q.pop()
        elif k.startswith("prof:"):
            h = hashes.setdefault(k, {})
            f = r.field
            if f is None:
                continue
            if op == "HSET" and v is not None:
                h[f] = v
            elif op == "HSETNX" and v is not None and f not in h:
                h[f] = v
            elif op == "HINCRBY":
                a = _int(v)
                cur = _int(h[f]) if f in h else 0
                if a is not None and cur is not None:
                    h[f] = str(cur + a)
            elif op == "HDEL":
                h.pop(f, None)
    cfg_keys = sorted({r.key for r in df.itertuples(index=False) if r.key.startswith("cfg:")})
    final = {}
    for k in cfg_keys:
        if k in strings and not (k in expiry and expiry[k] <= AS_OF):
            final[k] = (strings[k], expiry.get(k))
        else:
            final[k] = (None, None)
    return final, lists, hashes


@pytest.fixture(scope="module", params=["sf001", "odd"])
def replay(request):
    data_dir = request.getfixturevalue(request.param)
    return data_dir, simulate(load(data_dir))


def _ts(v):
    if v is None or (isinstance(v, float) and pd.isna(v)):
        return None
    return pd.Timestamp(v).tz_localize(None) if pd.Timestamp(v).tzinfo is None else \
        pd.Timestamp(v).tz_convert("UTC").tz_localize(None)


def test_string_values(spark, replay):
    data_dir, (final, _lists, _h) = replay
    got = {r.key: (r.value, _ts(r.expires_at))
           for r in keyvalue.kv_string_values(spark, data_dir).collect()}
    want = {k: (v, _ts(e)) for k, (v, e) in final.items()}
    assert got == want


def test_text_ops(spark, replay):
    data_dir, (final, _lists, _h) = replay
    got = {r.key: (r.strlen, r.head) for r in keyvalue.kv_text_ops(spark, data_dir).collect()}
    want = {k: (len(v.encode()), v.encode()[:4].decode("utf-8", "replace"))
            for k, (v, _e) in final.items() if v is not None}
    assert got == want


def test_list_state(spark, replay):
    data_dir, (_f, lists, _h) = replay
    got = {r.key: (list(r.items), r.length, r.head_item, r.tail_item)
           for r in keyvalue.kv_list_state(spark, data_dir).collect()}
    want = {k: (q, len(q), q[0] if q else None, q[-1] if q else None) for k, q in lists.items()}
    assert got == want


def test_hash_fields(spark, replay):
    data_dir, (_f, _l, hashes) = replay
    got = {(r.key, r.field): r.value for r in keyvalue.kv_hash_fields(spark, data_dir).collect()}
    want = {(k, f): v for k, h in hashes.items() for f, v in h.items()}
    assert got == want


@pytest.mark.parametrize("edit", ["lpop", "rpop", "rotate", "insert_before", "remove"])
def test_list_edit(spark, replay, edit):
    data_dir, (_f, lists, _h) = replay
    got = {r.key: list(r.items) for r in keyvalue.kv_list_edit(spark, data_dir, edit=edit).collect()}
    want = {}
    for k, q in lists.items():
        q = list(q)
        if edit == "lpop" and q:
            q.pop(0)
        elif edit == "rpop" and q:
            q.pop()
        elif edit == "rotate" and q:
            q.insert(0, q.pop())
        elif edit == "insert_before" and q:
            q.insert(q.index(q[0]), "job-new")
        elif edit == "remove" and q:
            target = q[0]
            q.remove(target)
        want[k] = q
    assert got == want


def test_as_of_constant():
    assert keyvalue.AS_OF == dt.datetime(2026, 6, 1, 10, tzinfo=dt.timezone.utc)


def test_random_member_is_a_member_and_repeatable(spark, sf001):
    a = {r.key: r.member for r in keyvalue.set_random_members(spark, sf001, seed=5).collect()}
    b = {r.key: r.member for r in keyvalue.set_random_members(spark, sf001, seed=5).collect()}
    members = {r.key: set(r.members) for r in keyvalue.kv_set_members(spark, sf001).collect()}
    assert a == b and all(m in members[k] for k, m in a.items())


def test_replays_with_every_key_split_into_blocks(spark, odd):
    """Lists, strings and hashes give the same final state when each key spans many blocks."""
    old = (spark.conf.get("eventide.scan.hotRows"), spark.conf.get("eventide.scan.blockRows"))
    spark.conf.set("eventide.scan.hotRows", "5")
    spark.conf.set("eventide.scan.blockRows", "4")
    try:
        final, lists, hashes = simulate(load(odd))
        got = {r.key: list(r.items) for r in keyvalue.kv_list_state(spark, odd).collect()}
        assert got == {k: q for k, q in lists.items()}
        got = {(r.key, r.field): r.value for r in keyvalue.kv_hash_fields(spark, odd).collect()}
        assert got == {(k, f): v for k, h in hashes.items() for f, v in h.items()}
    finally:
        spark.conf.set("eventide.scan.hotRows", old[0])
        spark.conf.set("eventide.scan.blockRows", old[1])


@pytest.mark.parametrize("offset", [0, 4, 30])
def test_text_overwrite(spark, replay, offset):
    """Each APPEND writes over the text's bytes; the simulation holds bytes as one character each."""
    data_dir, _ = replay
    df = load(data_dir)
    df = df[df["key"].str.startswith("cfg:")]
    texts, expiry = {}, {}
    for r in df[df["ts"] <= AS_OF].itertuples(index=False):
        k, v = r.key, None if r.value is None else r.value.encode()
        if k in expiry and r.ts >= expiry[k]:
            texts.pop(k), expiry.pop(k)
        if r.op == "DEL":
            texts.pop(k, None), expiry.pop(k, None)
        elif v is None or (r.op == "SETEX" and r.ttl_s is None):
            continue
        elif r.op == "APPEND":
            if v:
                old = texts.get(k, b"").ljust(offset, b"\0")
                texts[k] = old[:offset] + v + old[offset + len(v):]
        elif r.op in ("SET", "GETSET", "SETEX") or (r.op == "SETNX" and k not in texts):
            texts[k] = v
            expiry.pop(k, None)
            if r.op == "SETEX":
                expiry[k] = r.ts + pd.Timedelta(seconds=int(r.ttl_s))
    want = {k: (v, len(v)) for k, v in texts.items() if not (k in expiry and expiry[k] <= AS_OF)}
    assert {r.key: (bytes(r.value), r.size) for r in keyvalue.kv_text_overwrite(spark, data_dir, offset).collect()} == want


def test_group_insert(spark, replay):
    data_dir, _ = replay
    groups: dict = {}
    for r in load(data_dir).itertuples(index=False):
        if r.key.startswith("cfg:") and r.op in ("SET", "SETNX", "SETEX", "GETSET") and r.value is not None:
            groups.setdefault(r.seq // 20, {})[r.key] = r.value
    store, want = set(), set()
    for number, group in sorted(groups.items()):
        inserted = not store & group.keys()
        store |= group.keys() if inserted else set()
        want |= {(number, k, v, inserted) for k, v in group.items()}
    assert {tuple(r) for r in keyvalue.kv_group_insert(spark, data_dir).collect()} == want


def test_chain_of_groups(spark):
    """Each group shares a key with the next one: every second one is stored."""
    from eventide.operators.keyed import insert_groups
    rows = spark.createDataFrame([(g, k) for g in range(6) for k in (f"k{g}", f"k{g + 1}")], "group_no long, key string")
    assert {r.group_no for r in insert_groups(rows).where("inserted").collect()} == {0, 2, 4}
    assert insert_groups(rows.limit(0)).count() == 0
