"""Configuration for the listing site and the ad API: URLs, categories and HTML selectors."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from offermill.functions.html import Profile, Selector, profile_from_dict

# Category slugs used in the listing site's URLs, in order of precedence.
CATEGORY_SLUGS = (
    "can-ho-chung-cu",
    "nha-rieng",
    "nha-biet-thu-lien-ke",
    "nha-mat-pho",
    "shophouse-nha-pho-thuong-mai",
    "dat-dat-nen",
)

# HTML selectors for the listing site: result pages first, then detail pages.
SITE_SELECTORS = {
    "pager": Selector("a", "re__pagination-number", many=True),
    "no_results": Selector("div", "re__srp-empty js__srp-empty"),
    "cards": Selector(
        "a",
        "js__product-link-for-product-id",
        many=True,
        fields={
            "href": Selector(attribute="href"),
            "published_date": Selector(
                "span", "re__card-published-info-published-at", "aria-label"
            ),
        },
    ),
    "title": Selector("h1", "re__pr-title pr-title js__pr-title"),
    "address": Selector("span", "re__pr-short-description js__pr-address"),
    "description": Selector(
        "div",
        "re__section-body re__detail-content js__section-body js__pr-description js__tracking",
    ),
    "publisher": Selector("div", "re__contact-name js_contact-name", "title"),
    "phone": Selector("span", "phoneEvent js__phone-event"),
    "short_info": Selector(
        "div",
        "re__pr-short-info-item js__pr-short-info-item",
        many=True,
        fields={
            "label": Selector("span", "title"),
            "value": Selector("span", "value"),
            "extra": Selector("span", "ext"),
        },
    ),
    "spec": Selector(
        "div",
        "re__pr-specs-content-item",
        many=True,
        fields={
            "label": Selector("span", "re__pr-specs-content-item-title"),
            "value": Selector("span", "re__pr-specs-content-item-value"),
        },
    ),
}


@dataclass(frozen=True)
class ListingSite:
    """Configuration for the HTML listing site.

    With ``dot_groups_thousands``, a dot is a thousands separator, so an area of '1.200' is parsed as 1200.
    It is off by default to keep new records consistent with earlier crawls, which stored that value as 1.2.
    """

    host: str = "https://listings.example"
    category_slugs: tuple[str, ...] = CATEGORY_SLUGS
    selectors: Profile = field(default_factory=SITE_SELECTORS.copy)
    dot_groups_thousands: bool = False

    @classmethod
    def from_dict(cls, settings: Mapping) -> "ListingSite":
        """Build a site from parsed configuration. Unspecified selectors keep their defaults."""
        selectors = SITE_SELECTORS | profile_from_dict(settings.get("selectors", {}))
        return cls(**{**settings, "selectors": selectors})

    def profile(self, *names: str) -> Profile:
        """Return the named selectors, so that a job extracts only the fields it needs."""
        return {name: self.selectors[name] for name in names}


@dataclass(frozen=True)
class AdApi:
    """Configuration for the JSON API: URL templates and page size."""

    list_url: str = (
        "https://ads.example/list?region_v2={region_v2}&cg={cg}&o={offset}&page={page}"
        "&st=s,k&limit={page_size}&w=1&key_param_included=true"
    )
    ad_url: str = "https://ads.example/ad/{list_id}"
    page_size: int = 20
    # If set, queries whose probe reports more ads than this are rejected instead of paginated.
    max_total: int | None = None


DEFAULT_SITE = ListingSite()
DEFAULT_API = AdApi()
