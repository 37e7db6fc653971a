"""Headers, labels and keywords used in exports and configuration sheets, and configurable rules."""

from __future__ import annotations

from dataclasses import dataclass

# Maps each entry column to its header in a time export.
ENTRY_HEADERS = {
    "date_text": "תאריך",
    "start_text": "שעת התחלה",
    "end_text": "שעת סיום",
    "project": "פרויקט",
    "description": "תיאור",
    "breaks": "הפסקות",
    "notes": "הערות",
    "tags": "תגיות",
}

# File name substrings that identify a configuration workbook or a distance list.
CONFIG_FILE_HINTS = ("Config",)
DISTANCE_FILE_HINTS = ("Distance", "מיקומים")

# Sheet names in a configuration workbook.
PROJECTS_SHEET = "Projects"
SETTINGS_SHEET = "Settings"
DISTANCES_SHEET = "Distances"

# Header rows used when writing those sheets.
CONFIG_HEADERS = {
    PROJECTS_SHEET: ("Project", "Map_To", "Active"),
    SETTINGS_SHEET: ("Setting", "Value"),
    DISTANCES_SHEET: ("מיקום א'", "מיקום ב'", 'מרחק (ק"מ)'),
}

# Header substrings that identify the columns when reading those sheets.
PROJECT_HINTS = ("project", "פרויקט", "שם")
ALIAS_HINTS = ("map", "alias", "מיפוי")
ACTIVE_HINTS = ("active", "פעיל", "לכלול")
KEY_HINTS = ("key",)
VALUE_HINTS = ("value", "setting", "ערך")
ORIGIN_HINTS = ("מיקום א",)
DEST_HINTS = ("מיקום ב",)
KM_HINTS = ("מרחק",)

# Keys of the two settings.
HOME_KEY = "Home_Location"
KEYWORDS_KEY = "Ignore_Keywords"

# Values parsed as true in a project's active cell.
TRUE_VALUES = ("yes", "true", "1", "1.0", "כן", "פעיל")

# The Hebrew abbreviation for kilometres.
KM_UNIT = 'ק"מ'

# Summary sheet names in a monthly workbook, in order.
SUMMARY_SHEETS = {
    "client_summary": "סיכום לפי לקוח",
    "detailed_report": "סיכום מפורט",
    "employee_summary": "סיכום עובד מקוצר",
    "travel_summary": "סיכום נסיעות",
}

# Column headers of the workbook, and the label of its total rows.
HEADINGS = {
    "date": "תאריך",
    "entry": "כניסה",
    "exit": "יציאה",
    "breaks": "הפסקות",
    "hours": 'סה"כ',
    "km": KM_UNIT,
    "route": "מסלול",
    "notes": "הערות",
}
TOTAL_LABEL = "Total"


@dataclass(frozen=True)
class Rules:
    """Options that control how entries are parsed and classified.

    Attributes:
        outside_tag: marks work done outside the regular day ("outside work hours").
        no_travel_tag: marks work that required no trip ("no travel").
        home_words: project names that refer to the worker's home location.
        default_keywords: fallback ignore keywords for workers who have none configured.
        summary_words: labels of the header and footer rows embedded in exports.
        alias_hops: maximum alias resolution depth for billed names; 0 bills a name as entered.
        whole_names: match keywords and summary words against the whole name instead of as
            substrings, so that "End" does not filter out "Backend".
        more_time_formats: also parse ``3/11/25``, ``9:00 PM`` and ISO dates and times with ``T``.
    """

    outside_tag: str = "מחוץ לשעות העבודה"
    no_travel_tag: str = "ללא נסיעה"
    home_words: tuple[str, ...] = ("בית", "הבית")
    default_keywords: tuple[str, ...] = (
        'סה"כ',
        "Total",
        "Grand Total",
        "משך",
        "משך יחסי",
    )
    summary_words: tuple[str, ...] = (
        'סה"כ',
        "Total",
        "Grand Total",
        "Start",
        "End",
        "Duration",
    )
    alias_hops: int = 3
    whole_names: bool = False
    more_time_formats: bool = False


DEFAULT_RULES = Rules()
