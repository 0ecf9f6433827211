"""DataFrame transformations, including parsing, change data capture, merging and auditing."""
