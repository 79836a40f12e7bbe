"""Tests for URL filtering. All sites and outcomes are synthetic."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from netlens.llm import shrinkage
from netlens.llm.corpus import SCHEMAS, get_page_labels
from netlens.llm.queries import URL_RULES
from netlens.llm.url_filter import UrlRule, filter_urls, host_reputation
from netlens.llm.urls import host_name, public_suffix, registered_domain
from tests.llm.corpora import create_test_df, count_rows
from tests.support import to_dicts, to_mapping

OUTCOMES_SCHEMA = "url string, bad boolean"


def make_outcome_rows(**hosts):
    """Build outcome rows from ``name=(bad, good)`` page counts, replacing underscores in host names with dots."""
    return [
        (f"https://{name.replace('_', '.')}/{page}", page < bad)
        for name, (bad, good) in hosts.items()
        for page in range(bad + good)
    ]


def expected_posteriors(leaf_counts):
    """Return the posterior bad rate and its 95% lower bound for each leaf of a ``{path: (bad, good)}`` tree."""

    def add_priors(counts):
        if () in counts:
            return {(): (counts[()][0] + 2, counts[()][1] + 1)}
        by_parent = defaultdict(list)
        excess_var = 0
        max_excess_var = 0
        for path in counts:
            by_parent[path[:-1]].append(path)
        for siblings in by_parent.values():
            if (
                len(observed := [counts[path] for path in siblings if counts[path][0]])
                > 1
            ):
                total = sum(n for n, _ in observed)
                rate = sum(bad for _, bad in observed) / total
                excess_var += sum(
                    n * (bad / n - rate) ** 2 for n, bad in observed
                ) - rate * (1 - rate) * (len(observed) - 1)
                max_excess_var += (
                    rate
                    * (1 - rate)
                    * (
                        total
                        - sum(n * n for n, _ in observed) / total
                        - len(observed)
                        + 1
                    )
                )
        strength = (
            2
            if not max_excess_var
            else (
                min(max(max_excess_var / excess_var - 1, 2), 1000)
                if excess_var > 0
                else 1000
            )
        )
        effective_counts = {
            path: [x * (strength + 1) / (raw[0] + strength) for x in raw]
            for path, raw in counts.items()
        }
        parent_counts = add_priors(
            {
                key: tuple(map(sum, zip(*map(effective_counts.get, siblings))))
                for key, siblings in by_parent.items()
            }
        )
        result = {}
        for path, (n, bad) in counts.items():
            prior_n, prior_bad = (
                parent - child
                for parent, child in zip(
                    parent_counts[path[:-1]], effective_counts[path]
                )
            )
            weight = max(
                1 / (1 - strength / (strength + 1) * prior_n / (prior_n + 1)) - 1, 2
            )
            result[path] = n + weight, bad + weight * prior_bad / prior_n
        return result

    counts = add_priors(
        {path: (bad + good, bad) for path, (bad, good) in leaf_counts.items()}
    )
    stddevs = {
        path: (bad * (n - bad) / (n + 1)) ** 0.5 / n
        for path, (n, bad) in counts.items()
    }
    return {
        path: (bad / n, max(bad / n - 1.644854 * stddevs[path], 0))
        for path, (n, bad) in counts.items()
    }


def test_longest_matching_rule_takes_precedence(spark):
    long_path = "/en/" + "x" * 200_000
    cases = [
        (
            "HTTP://WWW.Example.COM/en/a?q=/x#y",
            "www.example.com",
            "/en/a",
            "www.example.com/en/",
            "allow",
        ),
        (
            "http://a.example.com/en/",
            "a.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        ("http://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
        ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
        ("http://example.com?/en/", "example.com", "", None, "allow"),
        ("http://example.com:80/en/", "example.com:80", "/en/", None, "allow"),
        ("a/b://net/es/x://y", "net", "/es/x://y", "net/es/", "block"),
        ("://É.net/fr/\n#", "É.net", "/fr/\n", "net/fr/", "block"),
        (
            "http://example.com" + long_path,
            "example.com",
            long_path,
            "example.com/en/",
            "block",
        ),
        ("example.com/en/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    cases_with_ids = [*enumerate(cases), (0, cases[0]), (None, cases[1])]
    pages_df = create_test_df(
        spark,
        [(page_id, case[0], None) for page_id, case in cases_with_ids],
        SCHEMAS["pages"],
    )
    result_df = filter_urls(
        pages_df,
        create_test_df(spark, [], OUTCOMES_SCHEMA),
        [*URL_RULES, UrlRule("allow", "net", "/fr/")],
    )
    expected = Counter((page_id, *case[1:]) for page_id, case in cases_with_ids)
    assert (
        count_rows(result_df, "page_id", "host", "path", "rule", "verdict") == expected
    )


def test_hosts_with_few_observations_shrink_toward_related_hosts(spark):
    hosts = {
        f"h{host}_fine{site}_org": (host % 2, 30)
        for site in range(12)
        for host in range(4)
    }
    hosts |= {f"h{host}_spam_org": (30, host % 2) for host in range(4)}
    hosts |= {"unlucky_fine0_org": (1, 0), "hacked_fine1_org": (60, 1)}
    outcomes_df = create_test_df(
        spark,
        [*make_outcome_rows(**hosts), (None, None), ("https://new.spam.org/", None)],
        OUTCOMES_SCHEMA,
    )
    expected = {
        "h0.spam.org": "block",
        "new.spam.org": "block",
        "ann@h1.spam.org.:8080": "block",
        "exempt.spam.org": "allow",
        "hacked.fine1.org": "block",
        "h0.fine1.org": "allow",
        "unlucky.fine0.org": "allow",
        "unknown.test": "allow",
    }
    pages_df = create_test_df(
        spark, [(1, f"http://{host}/", None) for host in expected], SCHEMAS["pages"]
    )
    assert (
        to_mapping(
            filter_urls(pages_df, outcomes_df, [UrlRule("allow", "exempt.spam.org")]),
            "host",
            "verdict",
        )
        == expected
    )


def test_posteriors_match_three_level_reference_model(spark):
    rng, leaf_counts = random.Random(3), {}
    for suffix, base_rate in (("org", 0.1), ("co.uk", 0.3), ("test", 0.4)):
        for site in range(12):
            site_rate = rng.betavariate(8 * base_rate, 8 * (1 - base_rate))
            for host in range(rng.randint(1, 5)):
                rate, n_pages = rng.betavariate(
                    20 * site_rate, 20 * (1 - site_rate)
                ), rng.randint(2, 40)
                bad = sum(rng.random() < rate for _ in range(n_pages))
                leaf_counts[suffix, f"site{site}", f"h{host}"] = bad, n_pages - bad
    outcomes = make_outcome_rows(
        **{".".join(path[::-1]): counts for path, counts in leaf_counts.items()}
    )
    actual = {
        row["host_name"]: row
        for row in to_dicts(
            host_reputation(create_test_df(spark, outcomes, OUTCOMES_SCHEMA))
        )
    }
    for path, expected in expected_posteriors(leaf_counts).items():
        host = actual[".".join(path[::-1])]
        assert (host["bad_rate"], host["lower_bound"]) == pytest.approx(
            expected, abs=1e-4
        )


@pytest.mark.parametrize(("bad_pages", "own_verdict"), [(1, "allow"), (500, "block")])
def test_single_bad_host_does_not_block_unrelated_hosts(spark, bad_pages, own_verdict):
    expected = {
        "www.bad.org": own_verdict,
        "www.other.org": "allow",
        "other.test": "allow",
    }
    pages_df = create_test_df(
        spark, [(1, f"http://{host}/", None) for host in expected], SCHEMAS["pages"]
    )
    outcomes_df = create_test_df(
        spark, make_outcome_rows(www_bad_org=(bad_pages, 0)), OUTCOMES_SCHEMA
    )
    assert to_mapping(filter_urls(pages_df, outcomes_df), "host", "verdict") == expected


def test_large_rule_table_matches_brute_force(spark):
    def random_host_and_path(max_labels, max_path_chars):
        host = ".".join(rng.choices("abcdef", k=rng.randint(1, max_labels)))
        return host, "/" + "".join(rng.choices("xy/", k=rng.randint(3, max_path_chars)))

    rng = random.Random(4)
    rules = [
        (rng.choice(["allow", "block"]), *random_host_and_path(4, 7))
        for _ in range(100_000)
    ]
    pages = [random_host_and_path(6, 9) for _ in range(100)] + [("g", "/xxx")]
    expected = Counter()
    for page_id, (host, path) in enumerate(pages):
        matches = [
            (suffix + prefix, verdict)
            for verdict, suffix, prefix in rules
            if path.startswith(prefix) and host.endswith(suffix)
        ]
        best_match = min(
            matches,
            key=lambda match: (-len(match[0]), match[1] != "block", match[0]),
            default=(None, "allow"),
        )
        expected[page_id, *best_match] += 1
    pages_df = create_test_df(
        spark,
        [(n, f"http://{host}{path}", None) for n, (host, path) in enumerate(pages)],
        SCHEMAS["pages"],
    )
    rules_df = create_test_df(
        spark,
        [*rules, ("block", None, "/")],
        "verdict string, host string, path string",
    )
    assert (
        count_rows(
            filter_urls(pages_df, create_test_df(spark, [], OUTCOMES_SCHEMA), rules_df),
            "page_id",
            "rule",
            "verdict",
        )
        == expected
    )


def test_recovers_prior_strength_from_beta_binomial_counts(spark):
    rng = random.Random(1)
    rates = [rng.betavariate(3, 12) for _ in range(3000)]
    groups = [(40, sum(rng.random() < rate for _ in range(40))) for rate in rates]
    counts_df = spark.createDataFrame(groups, "trials long, failures long")
    fitted = shrinkage.with_pooled_prior(counts_df).first()
    assert fitted["prior_mean"] == pytest.approx(0.2, abs=0.01)
    assert fitted["prior_strength"] == pytest.approx(15, rel=0.1)


def test_extracts_public_suffix_and_registered_domain(spark):
    cases = [
        ("a.b.shop.co.uk", "co.uk", "shop.co.uk"),
        ("www.shop.uk.", "uk", "shop.uk"),
    ]
    cases += [
        ("10.0.0.1:80", "", "10.0.0.1"),
        ("a.b.gov.za", "gov.za", "b.gov.za"),
        ("a.taco.de", "de", "taco.de"),
    ]
    cases += [
        ("localhost", "localhost", "localhost"),
        ("[::1]:443", "", "[::1]"),
        ("", "", ""),
    ]
    hosts_df = create_test_df(
        spark, [case[:1] for case in cases], "given string"
    ).withColumn("name", host_name("given"))
    result_df = hosts_df.withColumns(
        {"suffix": public_suffix("name"), "domain": registered_domain(F.col("name"))}
    )
    assert count_rows(result_df, "given", "suffix", "domain") == Counter(cases)


def test_joins_labels_to_pages_by_doc_id_in_url_path(spark):
    urls = [
        "http://a.org/en/1.html",
        "http://a.org/2/?x=3",
        "http://a.org/3#top",
        "http://a.org/4",
        "http://1/",
        None,
    ]
    pages_df = create_test_df(
        spark,
        [(0, url, None) for url in [*urls, urls[0], f"http://a.org/{'9' * 30}"]],
        SCHEMAS["pages"],
    )
    label_rows = [
        (1, 1, 0),
        (2, 1, 0),
        (2, 0, 0),
        (3, None, 1),
        (4, None, None),
        (None, 0, 0),
    ]
    labels_df = create_test_df(spark, label_rows, SCHEMAS["labels"])
    assert to_mapping(get_page_labels(pages_df, labels_df), "url", "bad") == dict(
        zip(urls, [False, True, True])
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        filter_urls(
            create_test_df(spark, [], SCHEMAS["pages"]),
            create_test_df(spark, [], OUTCOMES_SCHEMA),
        ).count()
        == 0
    )
