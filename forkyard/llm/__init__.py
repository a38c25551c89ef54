"""Jobs that prepare text corpora: cleaning, de-duplication, scoring, tokenising and packing."""
