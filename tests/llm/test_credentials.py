"""Credential parts against a plain search; all names, keys and passwords are made up for the tests."""

import re

from orderlens.llm import credentials
from tests.llm.samples import ODD, documents, prose

KEY = "aB3" + "xY7/" * 9 + "k"
HEX = "0123456789abcdef" * 2


def _by_hand(text, reach=credentials.REACH):
    parts = []
    for order, p in enumerate(credentials.PARTS):
        for m in re.finditer(p.pattern, text or "", re.ASCII):
            if len(m[p.group]) >= p.length:
                parts.append((m.start(), order, m.end(), p))

    def near(part, role):
        return any(q[3].role == role and q[0] <= part[2] + reach and q[2] >= part[0] - reach for q in parts)

    told = [p for p in parts if all(near(p, role) for role in p[3].needs)]
    return [(start, stop, p.kind, bool(p.needs)) for start, _, stop, p in sorted(told, key=lambda x: x[:3])]


def test_spans_equal_a_plain_search(spark):
    texts = [
        *ODD,
        f"\U0001f600é Password: hunter2hunter2 and API-KEY api_key='{KEY}' token = short token=long.enough",
        f"AKIA{'Q7' * 9} {KEY} https://files.example/x?y=1",
        f"AKIA{'Q7' * 9} {prose(1, 80)} {KEY} 10.0.0.1:8080",
        f"user: alice {KEY} 10.0.0.1",
        f"alice@mail.example wrote: {prose(2, 50)}",
        f"alice@mail.example / {HEX} / {HEX}ff AKIA12",
        f"{KEY} at https://files.example, nobody signs in",
        f"secret: token = secret: abcdefghij {'f' * 900} login=bob",
        " ".join(f"user=u{k} {prose(k, 15)} token={k:08d}" for k in range(400)),
    ]
    got = {r.doc_id: [tuple(s) for s in r.spans] for r in credentials.find_credentials(documents(spark, texts)).collect()}
    assert got == {k: _by_hand(t) for k, t in enumerate(texts)}
    kinds = [[s[2] for s in got[len(ODD) + k]] for k in range(7)]
    assert kinds[1:6] == [["access", "key", "endpoint"], ["access"], ["account", "key", "endpoint"], [], ["mail", "hex", "hex"]]
    assert kinds[6] == []


def test_repeated_ids_and_empty_tables(spark):
    docs = documents(spark, ["token=12345678", None, "token=12345678"], [None, 1, 1])
    assert sorted(len(r.spans) for r in credentials.find_credentials(docs).collect()) == [0, 1, 1]
    assert credentials.find_credentials(docs.limit(0)).count() == 0
