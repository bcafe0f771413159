"""Quality counts against a direct count, and verdicts on hosts."""

import random
import re

import numpy as np

from cabstar.llm.host_quality import COUNTS, host_failure_rates, judge_documents, text_counts

GOOD = " ".join(f"word{i}" for i in range(60))


def direct(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    repeated = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            sum(line in lines[:i] for i, line in enumerate(lines)), len(repeated))


def test_counts_equal_a_direct_count():
    rng = random.Random(2)
    for _ in range(300):
        text = "".join(rng.choice(["a", "b", "é#", "%", "ccc"]) + rng.choice([" ", "\n", "\t ", "\xa0", "\r\n"]) for _ in range(rng.randint(0, 60)))
        assert text_counts(text) == direct(text)


def test_hosts_that_differ_by_chance_are_treated_alike(spark):
    rng = np.random.default_rng(1)
    rows = [(f"h{host}", bool(rng.random() < 0.4)) for host in range(2000) for _ in range(3)]
    rates = [r.failure_rate for r in host_failure_rates(spark.createDataFrame(rows, "host string, failed boolean")).collect()]
    assert len(rates) == 2000 and 0.35 < min(rates) and max(rates) < 0.45


def test_a_bad_host_is_rejected_and_a_small_one_spared(spark):
    # Made-up hosts: most are good, one fails nearly always, and one has a single failed document.
    rows = [(host * 100 + i, GOOD if i % 20 else "short", f"good{host}", 0) for host in range(15) for i in range(40)]
    rows += [(9000 + i, GOOD if i % 10 == 0 else "short", "bad", 0) for i in range(60)]
    rows += [(9900, "short", "small", 0), (9901, GOOD, "small", 0), (9902, GOOD, None, 0), (9903, None, None, 0), (9904, " ".join(map(str, range(400_000))), None, 0)]
    judged = judge_documents(spark.createDataFrame(rows, "doc_id long, text string, source string, kept int"))
    kept = {r.doc_id: r.kept for r in judged.collect()}
    assert not any(kept[9000 + i] for i in range(60))
    assert [kept[i] for i in range(9900, 9905)] == [False, True, True, False, True]
    assert all(kept[host * 100 + i] == (i % 20 > 0) for host in range(15) for i in range(40))
    assert set(COUNTS) < set(judged.columns) and judge_documents(judged.limit(0).withColumn("text", judged.host).withColumnRenamed(
        "host", "source")).isEmpty()
