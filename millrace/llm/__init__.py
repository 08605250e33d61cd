"""Operators for preparing training text: filtering, de-duplication,
decontamination, redaction, archives, token counts and packing."""
