"""DataFrame-to-DataFrame transformations that do not depend on the current time or on table locations."""
