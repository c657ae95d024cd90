"""Column expressions shared by every job."""

from missive.functions.mail import (CONTROL_AND_SPACE, address_of, calendar_month,
                                    fold_case, is_blank, is_reply, month_of, own_text,
                                    send_seconds, send_weekday_hour)
from missive.functions.stop_words import STOP_WORDS
from missive.functions.text import (explode_terms, explode_words, is_stop_word, terms,
                                    words)

__all__ = [
    "CONTROL_AND_SPACE", "STOP_WORDS", "address_of", "calendar_month", "explode_terms",
    "explode_words", "fold_case", "is_blank", "is_reply", "is_stop_word", "month_of",
    "own_text", "send_seconds", "send_weekday_hour", "terms", "words",
]
