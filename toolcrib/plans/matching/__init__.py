"""Candidate retrieval, recommendations and their evaluation, with a guardrail against ungrounded part numbers."""
