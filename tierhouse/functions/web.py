"""URL classification and IP address parsing and validation for the access log."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tierhouse.functions.parsing import as_int

CART_SUFFIX = "/cart"
MAX_OCTET = 255

_OCTET = "(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])"
_IPV4_ADDRESS = rf"^{_OCTET}(?:[.]{_OCTET}){{3}}\z"


def is_cart_event(url: Column | str = "url") -> Column:
    """Check whether a page event is an add-to-cart event. All other events are product views."""
    return F.coalesce(F.rtrim(url).endswith(CART_SUFFIX), F.lit(False))


def is_well_formed_ip(name: str = "ip") -> Column:
    """Check for strict IPv4 format: four octets of one to three digits, each at most 255."""
    return F.coalesce(F.col(name).rlike(_IPV4_ADDRESS), F.lit(False))


def ip_octet(name: str, position: int) -> Column:
    """Extract the octet at ``position`` (1-based, from the right) as an integer.

    Returns null if the octet is empty or missing, or if the address has more than four octets.
    """
    octet = as_int(f"nullif(split_part({name}, '.', {-position}), '')")
    return F.when(F.size(F.split(name, "[.]")) <= 4, octet)


def is_invalid_ip(name: str = "ip") -> Column:
    """Flag invalid IP addresses using the quality report's lenient rule.

    An address is invalid if it is null, does not have four octets, does not start with an integer
    or has an octet above 255. Values such as ``10.x.3.4`` and ``-10.2.3.4`` are therefore accepted.
    """
    octets = [ip_octet(name, position) for position in (4, 3, 2, 1)]
    is_invalid = (
        octets[0].isNull()
        | (F.size(F.split(name, "[.]")) != 4)
        | (F.greatest(*octets) > MAX_OCTET)
    )
    # Fast path: nearly all addresses are well formed, so one regex match avoids the four casts.
    return F.when(is_well_formed_ip(name), False).otherwise(is_invalid)
