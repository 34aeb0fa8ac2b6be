"""Individual job steps, run in isolation to inspect their effect on an input dataset."""
