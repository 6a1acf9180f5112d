"""The audit against running every order of the filters over every document."""

import random
import re
from itertools import permutations

from tablescope.llm.filter_audit import audit_filters

DOCS = "doc_id long, text string, source string, n long, mask int"


def _plain(docs, labels):
    """Every order applied from left to right, per part."""
    first = {}
    for doc_id, text, *_ in docs:
        first[text or ""] = min(first.get(text or "", doc_id), doc_id)
    parts = {}
    for doc_id, text, source, *_ in docs:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = {
            "A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
            "D": bool(re.search(r"[#$%&*|]", text)), "E": doc_id > first[text],
        }
        good, toxic = labels.get(doc_id, (0, 0))
        parts.setdefault(source or "", []).append(({k for k, v in fails.items() if v}, good == 1, toxic == 1))
    out = {}
    for part, held in parts.items():
        shapley = dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = held
            for step, letter in enumerate(order, 1):
                gone, stay = [d for d in left if letter in d[0]], [d for d in left if letter not in d[0]]
                shapley[letter] += len(gone)
                fail = sum(letter in d[0] for d in held)
                out[part, "".join(order), step] = [len(stay), len(gone), fail - len(gone), sum(d[0] == {letter} for d in held), sum(d[1] for d in gone), sum(d[2] for d in gone)]
                left = stay
        for order in permutations("ABCDE"):
            for step, letter in enumerate(order, 1):
                out[part, "".join(order), step].append(shapley[letter])
    return out


def test_equal_to_running_every_order(spark):
    pick = random.Random(2)
    words = ["one", "two", "BIG", "a#b", "x|y", "ß", " ", *(f"w{k}" for k in range(90))]
    texts = [None, "", " \t\n", "One", *(pick.choice([" ", "\n ", "\t"]).join(pick.choices(words[pick.choice([0, 7]) :], k=pick.choice([3, 49, 50, 60, 400]))) for _ in range(60))]
    docs = [(k, pick.choice(texts), pick.choice(["web", "web", "news", "", None]), 1, 2) for k in range(400)]
    labels = {k: (pick.choice([0, 1, None]), pick.choice([0, 1, None])) for k in range(0, 500, 2)}
    marks = spark.createDataFrame([(k, *v) for k, v in labels.items()] + [(None, 1, 1)], "doc_id long, quality int, toxic int")
    rows = audit_filters(spark.createDataFrame(docs, DOCS), marks).collect()
    found = {tuple(r[:3]): list(r[3:]) for r in rows}
    assert len(rows) == len(found) == 3 * 600
    assert found == _plain(docs, labels)


def test_repeated_rows_missing_ids_and_no_documents(spark):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    docs = spark.createDataFrame([(1, "same", "s", 0, 0), (1, "same", "s", 0, 0), (None, "same", "s", 0, 0)], DOCS)
    last = audit_filters(docs, labels).where("filter_order = 'EABCD' and step = 1").first()
    assert (last.kept, last.removed, last.unique_fails) == (1, 2, 0)
    assert audit_filters(docs.limit(0), labels).collect() == []
