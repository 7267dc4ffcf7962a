"""Site profile: the constants that tie the jobs to one publishing site.

Every job takes these as defaults and lets the caller override them, so a
second site (or a test site) only needs a different profile.
"""

from __future__ import annotations

import datetime as _dt

# Canonical scheme and host that stored document URLs are put on.
BASE_URL = "https://www.centralbank.example"

# Host whose links (and subdomains' links) a crawl may follow.
SITE_HOST = "centralbank.example"

# Header and footer height, in points, cropped from every PDF page.
PDF_MARGIN = 65.0

# Recommended run order of the sources when their items are combined.
SOURCE_RANK = {
    "beige_book_archive": 1,
    "beige_book_current": 2,
    "fomc_calendar": 3,
    "historical_materials": 4,
}

# Family of the document kinds that the family table does not list.
MISC_FAMILY = "miscellaneous"

# Release schedule used when a document states no release date.
# Days after the meeting for each rule; five years is written as
# 5 * 365.25 days, which adds 1826 whole days to a date.
FIVE_YEARS_DAYS = 1826
NEXT_MEETING_DEFAULT_DAYS = 42
MINUTES_RECENT_FROM = _dt.date(2004, 12, 1)
MINUTES_RECENT_DAYS = 21
MINUTES_MIDDLE_FROM = _dt.date(1993, 2, 1)
MINUTES_MIDDLE_DAYS_AFTER_NEXT = 3
ACTIONS_KINDS = ("record_of_policy_actions", "minutes_of_actions")
HISTORICAL_MINUTES_KINDS = ("historical_minutes", "intermeeting_executive_committee_minutes")
HISTORICAL_MINUTES_FLOOR = _dt.date(1964, 1, 1)
TRANSCRIPT_FLOOR = _dt.date(1993, 11, 1)
SAME_DAY_KINDS = ("press_conference", "statement", "implementation_note")
FIVE_YEAR_KINDS = (
    "memoranda_of_discussion",
    "agenda",
    "greenbook",
    "greenbook_part_one",
    "greenbook_part_two",
    "greenbook_supplement",
    "tealbook_a",
    "tealbook_b",
)

# Page layouts of the site (CSS scopes used by the extractors).
HISTORICAL_YEAR_PATH = r"^/monetarypolicy/fomchistorical[0-9]{4}\.htm$"
RELEASE_YEAR_PATH = r"^/monetarypolicy/beigebook([0-9]{4})\.htm$"
RELEASE_CURRENT_PATH = r"^/monetarypolicy/beige-book-default\.htm$"

# Format tests on raw hrefs (case-sensitive substrings, PDF first).
PDF_MARK = ".pdf"
HTML_MARK = ".htm"
