"""Row-level expressions: calendar fields, planar geometry, map projection, parsing and labels."""
