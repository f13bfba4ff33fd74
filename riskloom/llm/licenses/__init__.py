"""License detection: find the licenses and rights-reserved notices that a text mentions or quotes."""

from riskloom.llm.licenses.rules import RULES, Rule, parse_rules
from riskloom.llm.licenses.scan import with_licenses

__all__ = ["RULES", "Rule", "parse_rules", "with_licenses"]
