"""Football analytics reports, implemented as DataFrame transformations over the tables and layers."""
