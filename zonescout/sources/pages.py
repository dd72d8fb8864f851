"""Extract listing cards from saved HTML pages of a business directory."""

from collections.abc import Iterator
from html.parser import HTMLParser

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonescout.functions.text import null_if_empty, to_single_spaces
from zonescout.sources.landed import decode_bodies, chunk_records, record_index_in_file

_TEXT_FIELDS = ("name", "address", "phone")

# HTML elements that have no end tag.
_VOID_ELEMENTS = set(
    "area base br col embed hr img input link meta source track wbr".split()
)

_PAGE_SCHEMA = """struct<
    page_url: string,
    cards: array<struct<name: string, address: string, phone: string, website: string>>>"""


def directory_cards(files_df: DataFrame) -> DataFrame:
    """Return one row per ``<li class="listing">``, numbered by ``card_no``, with file metadata.

    ``name``, ``address`` and ``phone`` hold the text of the card's first element with that class,
    and ``website`` holds the ``href`` of its first ``website`` element. ``page_url`` is the page's
    canonical link.
    """
    file_columns = [name for name in files_df.columns if name != "body"]
    cards_df = decode_bodies(files_df, _parse_page, _PAGE_SCHEMA).select(
        "*", F.posexplode("content.cards").alias("position", "card")
    )
    return cards_df.select(
        *file_columns,
        (record_index_in_file("position") + 1).alias("card_no"),
        "content.page_url",
        *(
            null_if_empty(to_single_spaces(f"card.{field}")).alias(field)
            for field in _TEXT_FIELDS
        ),
        "card.website",
    )


def _parse_page(body: bytes) -> Iterator[dict]:
    parser = _CardParser()
    parser.feed(body.decode(errors="replace"))
    parser.close()
    for cards in chunk_records(parser.cards):
        yield {"page_url": parser.page_url, "cards": cards}


class _CardParser(HTMLParser):
    def __init__(self):
        HTMLParser.__init__(self)
        self.page_url: str | None = None
        self.cards: list[dict] = []
        # Stack of the current card's open tags, each with the fields its text is appended to.
        self._open: list[tuple[str, list[str]]] = []

    def handle_starttag(self, tag, attrs):
        attributes = dict(reversed(attrs))
        classes = (attributes.get("class") or "").split()
        if tag == "link" and self.page_url is None:
            if "canonical" in (attributes.get("rel") or "").lower().split():
                self.page_url = attributes.get("href")
        elif tag == "li" and "listing" in classes:
            self.cards.append({})
            self._open = [(tag, [])]
        elif self._open:
            card = self.cards[-1]
            if "website" in classes:
                card.setdefault("website", attributes.get("href"))
            new_fields = [
                field
                for field in _TEXT_FIELDS
                if field in classes and field not in card
            ]
            card.update(dict.fromkeys(new_fields, ""))
            if tag not in _VOID_ELEMENTS:
                self._open.append((tag, self._open[-1][1] + new_fields))

    def handle_endtag(self, tag):
        for depth in reversed(range(len(self._open))):
            if self._open[depth][0] == tag:
                del self._open[depth:]
                return

    def handle_data(self, data):
        for field in self._open[-1][1] if self._open else ():
            self.cards[-1][field] += data
