"""Builders for synthetic HTML pages of the listing site."""

from tests.support.page_rules import ITEM_SPANS, MARKUP


def element(name, content="", **attributes):
    tag, css_class = MARKUP[name]
    attrs = "".join(
        f' {key.replace("_", "-")}="{value}"'
        for key, value in attributes.items()
        if value is not None
    )
    return (
        ""
        if content is None
        else f'<{tag} class="{css_class}"{attrs}>{content}</{tag}>'
    )


def item(block, *texts):
    spans = (
        f'<span class="{name}">{text}</span>'
        for name, text in zip(ITEM_SPANS[block], texts)
        if text is not None
    )
    return element(block, "".join(spans))


def card(href, date=None):
    return element("card", element("date", "Mới đăng", aria_label=date), href=href)


def result_page(*cards, pager=(1,), no_results=False):
    links = (element("pager", number) for number in pager)
    return "".join((element("no_results") if no_results else "", *cards, *links))


def detail_page(*parts, title="Bán nhà", address="Phường 1, Quận 2, Huế"):
    return "".join((element("title", title), element("address", address), *parts))
