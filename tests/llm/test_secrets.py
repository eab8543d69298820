"""Secret scans.  All secrets here are made up for the tests."""

import random
import re
import string

from retailstar.llm.secrets import Scanner, find_secrets, shared_identifiers

draw = random.Random(4)


def made_up(length: int) -> str:
    return "".join(draw.choices(string.ascii_letters + string.digits, k=length))


def brute_force(text: str) -> list[tuple[str, int, int]]:
    """The known forms as they are written down, each match checked afterwards."""
    forms = [("assign", r"""(?ai:(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?)([A-Za-z0-9+/_.=-]+)""", lambda m: len(m[2]) >= 6),
             ("access", r"AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 20), ("hex", r"[0-9a-f]+", lambda m: len(m[0]) >= 24)]
    found = [(m.start(), i, kind, m.end()) for i, (kind, form, ok) in enumerate(forms) for m in re.finditer(form, text) if ok(m)]
    return [(kind, start, end) for start, _, kind, end in sorted(found)]


def test_known_forms_equal_brute_force(spark):
    parts = ["password", "PassWD", "api_key", "APIKEY", "toKen", "token", "ſecret", "secret", '"', "'", " ", "  ", ":", "=", "abc", "abcdef", "é", "\n",
             "AKIA", "AKIA" + "Q7" * 8, "AKIA" + "Z" * 15, "0123456789abcdef01234567", "deadbeef", "F", "-"]
    texts = ["".join(draw.choices(parts, k=draw.randint(0, 40))) for _ in range(400)] + [None, "", "x" * 300_000 + " token=abcdef", "token: secret: abcdefg"]
    docs = spark.createDataFrame([(i, t, "k") for i, t in enumerate(texts)], "doc_id long, text string, kind string")
    found = {r.doc_id: [(s.kind, s.start, s.end) for s in r.spans if s.kind != "novel"] for r in find_secrets(docs).collect()}
    assert found == {i: brute_force(t or "") for i, t in enumerate(texts)}


def test_only_new_strings_after_a_telling_word_are_novel():
    scan = Scanner(["authentication_provider", "AuthenticationManagerFactory"]).spans
    key = made_up(40)
    context = "The client signs in with its private key "
    start = len(context)
    assert [(s[:3]) for s in scan(f"{context}{key} and goes on.")] == [(start, 3, start + 40)]
    assert scan(f"{context}AuthenticationManagerFactory and goes on.") == []
    assert scan(f"{context}{key} and goes on. {key}") == []  # what is repeated nearby is not new
    assert scan(f"The parcel has the number {key} and goes on.") == []


def test_made_up_keys_are_novel_and_new_compounds_of_known_names_are_not():
    names = ["connection", "authorize", "provider", "session", "register", "transport", "callback", "database", "customer", "inventory"]
    scan = Scanner([f"{a}_{b}" for a in names for b in names]).spans
    keys = sum(bool(scan(f"Authorization header: Bearer {made_up(32)}")) for _ in range(200))
    compounds = sum(bool(scan(f"Authorization header: Bearer {'_'.join(draw.choices(names, k=3))}")) for _ in range(200))
    assert keys > 190 and compounds < 10


def test_shared_identifiers_come_from_several_documents(spark):
    texts = ["common_identifier rare_identifier", "common_identifier common_identifier", "a common_identifier", None]
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    assert shared_identifiers(docs) == ["common_identifier"]
    assert shared_identifiers(docs.limit(0)) == []
