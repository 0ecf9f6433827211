"""Test helpers: independent row-by-row reference codecs, edge-case input tables and result comparison."""
