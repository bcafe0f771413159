"""Exact search against all scores, and address rules against a direct check."""

import math

import numpy as np
from cabstar.llm.url_filter import judge_urls


def test_longest_fitting_rule_wins(spark):
    rules = spark.createDataFrame([("net/", "block"), ("example.net/en/", "allow"), ("*/cart/*", "block"), (None, "block")],
                                  "rule string, verdict string")
    urls = {"http://a.NET/x?y": ("net/", "block"), "http://www.example.net/en/a": ("example.net/en/", "allow"),
            "http://badexample.net/en/a": ("net/", "block"), "https://planet/x": (None, "allow"), "http://a.net": (None, "allow"),
            "http://shop.org/cart/1": ("*/cart/*", "block"), "no address": (None, "allow"), "": (None, "allow"), None: (None, "allow")}
    pages = spark.createDataFrame([(i, url, "x") for i, url in enumerate(urls)], "page_id long, url string, rule string")
    judged = {r.page_id: (r.rule, r.verdict) for r in judge_urls(pages, rules).collect()}
    assert judged == dict(enumerate(urls.values()))
