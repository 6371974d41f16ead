"""Offence name analysis: severity labels, keyword rules, common offences and name families."""
