"""Column constraints for the stored tables."""

from rimeforge.operators.constraints import has_length, in_domain, in_range, not_null
from rimeforge.phonology import CHONGNIU_CLASSES, DIVISIONS, ROUNDINGS
from rimeforge.schemas import HEADWORDS

# Initials and rhymes are not restricted to the listed symbols, and a tone may be any string. Such
# rows load with null classes and are reported by ``audits.find_unlisted_symbols``.
SYLLABLE_RULES = (
    not_null("syllable_id"),
    not_null("initial"),
    has_length("initial", 1),
    in_domain("rounding", ROUNDINGS),
    not_null("division_no"),
    in_range("division_no", 1, len(DIVISIONS)),
    in_domain("chongniu", CHONGNIU_CLASSES),
    not_null("rhyme"),
    has_length("rhyme", 1),
    not_null("tone"),
    has_length("upper_speller", 1),
    has_length("lower_speller", 1),
)

# The syllable foreign key is not enforced: orphans are stored but excluded from the full view.
HEADWORD_RULES = tuple(not_null(name) for name in HEADWORDS.names)
