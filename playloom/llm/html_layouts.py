"""Synthetic labelled training pages covering common layouts that the extractor's corpus sample may lack."""

from __future__ import annotations

import random

from playloom.llm.html_tree import BOILERPLATE_TOKENS

# Attribute value that labels the main text of a synthetic page. It is stripped before feature extraction.
LABEL_TOKEN = "answer"

_FILLER_WORDS = "lorem ipsum dolor sit amet consectetur adipiscing elit sed do eiusmod tempor ut labore et".split()
_NOTICES = (
    "We use cookies.",
    "© All rights reserved.",
    "Advertisement",
    "Subscribe to our newsletter",
    "Sponsored",
)


def generate_synthetic_page(seed: int) -> str:
    """Generate a page of filler text: an article surrounded by menus, sidebars, notices, ads, forms and comments.

    Page regions are marked with semantic tags, classes, both or neither, and some pages mark only some regions. Many
    articles use boilerplate tokens as their topics, so those tokens also appear in the article's own ids, classes and
    ARIA labels.
    """
    rng = random.Random(seed)
    tag_prob = rng.choice((0, 0, 0.7, 1, 1))
    class_prob = rng.choice((0, 0, 0.7, 1))
    period_prob = rng.choice((0, 0.05, 0.15, 0.25))
    length_scale = rng.choice((8, 25, 50, 90))
    topic_prob = rng.choice((0, 0, 0.3, 0.8))
    topics = sorted(BOILERPLATE_TOKENS)

    def make_text(min_words: int, max_words: int) -> str:
        words = rng.choices(_FILLER_WORDS, k=rng.randint(min_words, max_words))
        return " ".join(word + "." * (rng.random() < period_prob) for word in words)

    def repeat(factory, min_count: int, max_count: int) -> str:
        return "".join(factory() for _ in range(rng.randint(min_count, max_count)))

    def maybe(probability: float, factory) -> str:
        return factory() if rng.random() < probability else ""

    def make_container(
        tag: str,
        names: str,
        inner_html: str,
        force_name: bool = False,
        extra_classes: str = "",
    ) -> str:
        tag = tag if tag in ("form", "span") or rng.random() < tag_prob else "div"
        if not force_name and rng.random() >= class_prob:
            return f'<{tag} class="box {extra_classes}">{inner_html}</{tag}>'
        name = rng.choice(("{}", "{}", "{}", "{}-box", "{}Area", "site-{}")).format(
            rng.choice(names.split())
        )
        attr_template = rng.choice(
            (
                'class="{} {}"',
                'class="{} {}"',
                'class="wide {} {}"',
                'id="{}" class="{}"',
            )
        )
        return (
            f"<{tag} {attr_template.format(name, extra_classes)}>{inner_html}</{tag}>"
        )

    def make_topic_words() -> list[str]:
        words = [
            rng.choice(topics),
            *rng.choices(_FILLER_WORDS, k=rng.choice((1, 1, 2, 4))),
        ]
        return rng.sample(words, len(words))

    def make_link(max_words: int = 2) -> str:
        return f"<a>{make_text(1, max_words)}</a>"

    def make_link_list(max_words: int = 2) -> str:
        list_html = (
            f"<ul>{repeat(lambda: f'<li>{make_link(max_words)}</li>', 2, 7)}</ul>"
        )
        return (
            list_html
            if rng.random() < 0.7
            else repeat(lambda: make_link(max_words) + " | ", 2, 7)
        )

    def make_snippet(min_words: int, max_words: int, prefix: str = "") -> str:
        return rng.choice(("{}", "<p>{}</p>")).format(
            f"{prefix} {make_text(min_words, max_words)} {maybe(0.4, make_link)}"
        )

    def make_ad(force_name: bool = False) -> str:
        names = " ".join(topics)
        text = make_snippet(3, 25, maybe(0.5, lambda: rng.choice(_NOTICES)))
        return make_container(rng.choice(("div", "aside")), names, text, force_name)

    def make_form() -> str:
        return make_container(
            "form",
            "search newsletter box",
            f"{make_snippet(1, 12)}<input><button>{make_text(1, 2)}</button>",
        )

    def make_teasers() -> str:
        return maybe(0.6, lambda: f"<h3>{make_text(1, 3)}</h3>") + make_link_list(9)

    def make_sidebar() -> str:
        about_text = maybe(0.4, lambda: make_snippet(10, 60))
        return make_container(
            "aside",
            "sidebar widget rail",
            about_text + repeat(make_teasers, 1, 2) + maybe(0.3, make_ad),
        )

    def make_comment_section(force_name: bool) -> str:
        def make_comment() -> str:
            author = f"<div>{rng.choice((make_link(), make_text(1, 4)))}</div>"
            tag = rng.choice(("div", "article"))
            return make_container(
                tag,
                "comment box",
                author + repeat(lambda: f"<p>{make_text(5, 70)}</p>", 1, 2),
            )

        title = maybe(
            0.7, lambda: f"<h3>{rng.choice(('Comments', make_text(1, 2)))}</h3>"
        )
        return make_container(
            "section",
            "comments discussion responses",
            title + repeat(make_comment, 1, 5) + maybe(0.4, make_form),
            force_name,
        )

    def label_content(tag: str, inner_html: str, attributes: str = "") -> str:
        return f'<{tag} itemprop="{LABEL_TOKEN}" {attributes}>{inner_html}</{tag}>'

    def make_topic_mention() -> str:
        tag = rng.choice(("a", "span"))
        attribute = rng.choice(("aria-label", "aria-label", "class", "id"))
        value = (" " if attribute == "aria-label" else "-").join(make_topic_words())
        return f'<{tag} {attribute}="{value}">{make_text(1, 3)}</{tag}> {make_text(0, length_scale)}'

    def make_paragraph() -> str:
        suffix = maybe(0.25 * topic_prob, make_topic_mention) or maybe(
            0.25, lambda: make_link(4)
        )
        return label_content(
            paragraph_tag, f"{make_text(1, 2 * length_scale)} {suffix}"
        )

    def make_topic_section() -> str:
        title_words = make_topic_words()
        heading_tag = rng.choice(("h2", "h3"))
        paragraphs = repeat(make_paragraph, 1, 3)
        id_attr = f'id="{"-".join(title_words)}"'
        heading = rng.choice((" ".join(title_words),) * 3 + (make_text(1, 4),))
        if rng.random() < 0.5:
            return (
                label_content(
                    heading_tag,
                    heading,
                    rng.choice((id_attr, id_attr, 'class="section-header"')),
                )
                + paragraphs
            )
        tag = rng.choice(("section", "section", "section", "div"))
        return f"<{tag} {id_attr}>{label_content(heading_tag, heading)}{paragraphs}</{tag}>"

    def make_definition() -> str:
        tag, term_tag, text_tag = rng.choice(
            (("dl", "dt", "dd"), ("details", "summary", "p"), ("div", "h4", "p"))
        )
        return f"<{tag}>{label_content(term_tag, make_text(1, 6))}{label_content(text_tag, make_text(3, 40))}</{tag}>"

    def make_embedded_boilerplate() -> str:
        widgets = (
            make_container("aside", "related share", make_link_list(8)),
            f"<aside>{make_snippet(3, 40)}</aside>",
            make_form(),
        )
        return maybe(class_prob, lambda: make_ad(force_name=True)) or rng.choice(
            widgets
        )

    def make_table_row() -> str:
        return f"<tr>{repeat(lambda: label_content('td', make_text(1, 4)), 2, 3)}</tr>"

    def make_block() -> str:
        factory_weights = {
            make_paragraph: 30,
            make_topic_section: 20 * topic_prob,
            lambda: label_content(paragraph_tag, make_text(1, 4)): 4,
            lambda: label_content(rng.choice(("h2", "h3")), make_text(1, 7)): 3,
            lambda: f"<ul>{repeat(lambda: label_content('li', make_text(1, 25)), 2, 4)}</ul>": 2,
            lambda: f"<blockquote>{label_content('p', make_text(5, 50))}</blockquote>": 1,
            lambda: label_content(
                rng.choice(("blockquote", "pre")), make_text(3, 50)
            ): 1,
            lambda: f"<table>{repeat(make_table_row, 1, 3)}</table>": 1,
            lambda: f"<section>{repeat(make_block, 1, 3)}</section>": 2,
            make_definition: 3,
            make_embedded_boilerplate: 5,
        }
        return rng.choices(list(factory_weights), factory_weights.values())[0]()

    paragraph_tag = rng.choice(("p", "p", "p", "p", "div"))
    headline = maybe(
        0.92, lambda: label_content(rng.choice(("h1",) * 6 + ("h2",)), make_text(1, 12))
    )
    body = make_paragraph() + repeat(make_block, 0, rng.choice((1, 5, 12)))
    article = (
        (
            headline
            and rng.choice(
                (
                    headline,
                    headline,
                    make_container("header", "entry-header box", headline),
                )
            )
        )
        + rng.choice((body, body, make_container("div", "entry-content box", body)))
        + maybe(0.2, lambda: make_container("footer", "share tags", make_link_list()))
    )
    if rng.random() < 0.04:
        return article
    comments_in_article = rng.random() < 0.2 * class_prob
    comments = maybe(0.45, lambda: make_comment_section(force_name=comments_in_article))
    article += comments * comments_in_article
    taxonomy_classes = maybe(
        topic_prob,
        lambda: repeat(
            lambda: f"{rng.choice(('category', 'tag'))}-{rng.choice(topics)} ", 1, 3
        ),
    )
    main_column = (
        maybe(
            0.95,
            lambda: make_container(
                "article",
                "post entry story article",
                article,
                bool(taxonomy_classes),
                taxonomy_classes,
            ),
        )
        or article
    )
    main_column += maybe(0.25, make_ad)
    main_column += maybe(
        0.3, lambda: make_container("section", "related recommended", make_teasers())
    ) + comments * (not comments_in_article)
    columns = [
        rng.choice((main_column, make_container("main", "content main", main_column))),
        maybe(0.6, make_sidebar),
        maybe(0.3, make_ad),
    ]
    rng.shuffle(columns)
    menu = maybe(
        0.9, lambda: make_container("nav", "menu navbar breadcrumbs", make_link_list())
    )
    brand = rng.choice(
        (make_link(), f"<div>{make_text(1, 8)}</div>", f"<h1>{make_link()}</h1>", "")
    )
    header = maybe(0.25, make_ad) + rng.choice(
        (
            menu,
            make_container(
                "header", "header masthead", brand + menu + maybe(0.3, make_form)
            ),
        )
    )
    footer = maybe(
        0.9,
        lambda: make_container(
            "footer",
            "footer",
            maybe(0.5, make_link_list) + make_snippet(1, 25, rng.choice(("©", ""))),
        ),
    )
    page = (
        header
        + rng.choice(("{}", "<div>{}</div>")).format("".join(columns))
        + maybe(0.15, make_form)
        + footer
    )
    wrappers = "<div>{}</div>", "<form>{}</form>", '<div class="sidebar-right">{}</div>'
    return maybe(0.4, lambda: rng.choice(wrappers).format(page)) or page
