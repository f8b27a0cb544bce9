"""Tests for HTML leaf blocks, the conditional random field and main text extraction, using synthetic pages."""

import random
from collections import Counter
from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tests.llm.corpus import (
    assert_colliding_columns_preserved,
    to_multiset,
    collect_dicts,
    prose,
    with_colliding_columns,
)
from tillhouse.llm.crf import LinearChainCRF, NegativeLogLikelihood
from tillhouse.llm.extraction import label_by_markup, train_extractor
from tillhouse.llm.html_blocks import extract_leaf_blocks
from tillhouse.sources.inline import create_inline_df


def make_pages_df(spark, rows):
    return create_inline_df(spark, rows, "html string, text string")


def nameless_page(seed: int) -> tuple[str, str]:
    rng = random.Random(seed)
    lines = [
        f"{prose(rng.random(), rng.randint(1, 60))}." for _ in range(rng.randint(3, 8))
    ]
    menu = "".join(f"<li><a href='/'>{word}</a>" for word in prose(seed, 4).split())
    body = f"<div><h1>Title {seed}</h1>{''.join(f'<p>{line}' for line in lines)}</div>"
    html = f"<div><ul>{menu}</ul></div><div><p>Buy now.</p></div>{body}<div><p>{prose(-seed, 9)}.</p></div>"
    return html, "\n".join([f"Title {seed}", *lines])


def path_score(model: LinearChainCRF, features, labels) -> float:
    emission_score = sum(
        model.weights[name]
        for names, label in zip(features, labels)
        if label
        for name in names
    )
    return emission_score + sum(
        model.transitions[previous][current]
        for previous, current in zip(labels, labels[1:])
    )


@pytest.mark.parametrize(
    ("html", "blocks"),
    [
        (
            "<title>t</title><style>p{}</style><script>a='</p>'</script><!-- <p>no --><p>yes",
            ["yes"],
        ),
        (
            "<p> a <b>b</b>c\n\td&nbsp;&amp;lt; &#233;&#x41; 1 < 2 </p>",
            ["a bc d &lt; éA 1 < 2"],
        ),
        (
            "<p><b>one<br><P>two<br>more<br> <br>three<hr>four",
            ["one", "two more", "three", "four"],
        ),
        (
            "<div>before<p>in</p>after</div></span></p>tail",
            ["before", "in", "after", "tail"],
        ),
        (
            "<p>a <button>x</button>b<svg><text>y</text></svg></p><div hidden><p>z</div>",
            ["a b"],
        ),
        (
            "<table><tr><td>a<td>b<tr><td>c</table><h1>d</h2>e",
            ["a", "b", "c", "d", "e"],
        ),
        ("<p>cut <a href='/unfinished", ["cut"]),
        ("<p>cut<script>var never", ["cut"]),
        ("<![odd[x]]><p>fine &am", ["fine &am"]),
    ],
)
def test_extracts_leaf_blocks(html, blocks):
    assert [block.text for block in extract_leaf_blocks(html)] == blocks


def test_linked_chars_counts_only_link_text_even_with_unclosed_tags():
    blocks = extract_leaf_blocks(
        "<p><a name='top'>ab <a href='/'>cde</a> f<p><a href='/'>gh<p>ij"
    )
    assert [block.linked_chars for block in blocks] == [3, 2, 0]


@pytest.mark.parametrize("length", range(7))
def test_viterbi_and_likelihood_match_brute_force(length):
    rng = np.random.default_rng(length)
    features = [[f"own{i}", f"shared{i % 2}"] for i in range(length)]
    examples = [
        (sequence, (rng.random(len(sequence)) < 0.5).tolist())
        for sequence in (features, features[:2])
    ]
    nll = NegativeLogLikelihood(examples, penalty=0)
    parameters = rng.normal(size=len(nll.names) + 4)
    model = LinearChainCRF(
        dict(zip(nll.names, parameters.tolist())),
        parameters[-4:].reshape(2, 2).tolist(),
    )

    def score_paths(sequence):
        return {
            labels: path_score(model, sequence, labels)
            for labels in product([False, True], repeat=len(sequence))
        }

    assert tuple(model.decode(features)) == max(
        score_paths(features), key=score_paths(features).get
    )
    loss, gradient = nll(parameters)
    log_normalizers = [
        np.logaddexp.reduce(np.array([*score_paths(sequence).values()], float))
        for sequence, _ in examples
    ]
    assert loss == pytest.approx(
        sum(log_normalizers)
        - sum(score_paths(sequence)[tuple(labels)] for sequence, labels in examples)
    )
    numerical_gradient = [
        (nll(parameters + 1e-6 * direction)[0] - loss) / 1e-6
        for direction in np.eye(len(parameters))
    ]
    assert gradient == pytest.approx(numerical_gradient, abs=1e-4)


def test_extracts_held_out_pages_without_semantic_markup(spark):
    oversized_page = ("<p>x" * 200_000, "x\n" * 200_000)
    labelled_df = make_pages_df(
        spark,
        [
            *map(nameless_page, range(1, 80)),
            (None, "x"),
            ("<p>x", None),
            oversized_page,
        ],
    )
    extractor = train_extractor(labelled_df, max_pages=80)
    held_out = [nameless_page(seed) for seed in range(100, 150)]
    assert to_multiset(
        collect_dicts(extractor.extract(make_pages_df(spark, held_out).drop("text"))),
        "html",
        "text",
    ) == Counter(held_out)


def test_drops_link_only_lists_and_keeps_mixed_lists(spark):
    def make_page(seed: int) -> tuple[str, str]:
        lines = [f"{prose(f'{seed} {n}', 30)}." for n in range(3)]
        items = prose(seed, 5).split()
        links = "".join(f"<li><a href='/'>{item}</a>" for item in items[:4])
        list_html = (
            f"<ul>{links}<li>{items[4]}</ul>" if seed % 2 else f"<ul>{links}</ul>"
        )
        html = (
            f"<article><p>{lines[0]}<p>{lines[1]}</p>{list_html}<p>{lines[2]}</article>"
        )
        return html, "\n".join([*lines[:2], *(items if seed % 2 else []), lines[2]])

    extractor = train_extractor(make_pages_df(spark, map(make_page, range(40))))
    assert all(
        extractor.main_text(html) == text
        for html, text in map(make_page, range(100, 120))
    )


def test_trains_on_markup_labels_and_handles_edge_case_pages(spark):
    template = "<nav><a>Home</a></nav><article><p>{}</p><div class='ad-slot'>Buy</div></article><footer>Us</footer>"
    pages = [*(template.format(prose(n, n)) for n in range(1, 40)), "<p>bare", None]
    labelled_df = label_by_markup(
        make_pages_df(spark, [(html, None) for html in pages])
    )
    assert to_multiset(collect_dicts(labelled_df), "text") == Counter(
        (prose(n, n),) for n in range(1, 40)
    )

    lines = [prose(n, 8) for n in range(20_000)]
    cases = [(None, ""), ("", ""), ("", ""), ("<nav><a>Home</a></nav>", "")]
    cases += [(template.format("<p>".join(lines)), "\n".join(lines))]
    cases += [("<section>" * 30_000 + template.format("deep down"), "deep down")]
    extractor = train_extractor(labelled_df)
    actual = collect_dicts(
        extractor.extract(
            with_colliding_columns(make_pages_df(spark, cases)).withColumn(
                "text", lit(1)
            )
        )
    )
    assert to_multiset(actual, "html", "text") == Counter(cases)
    assert_colliding_columns_preserved(actual)


def test_keeps_all_blocks_when_training_set_is_empty(spark):
    extractor = train_extractor(make_pages_df(spark, []))
    assert extractor.main_text("<nav>a</nav><p>b") == "a\nb"
    assert extractor.extract(make_pages_df(spark, [])).collect() == []
