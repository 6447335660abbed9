"""Text-corpus operators for preparing training data: filtering, de-duplication, tokenising, packing and archives."""
