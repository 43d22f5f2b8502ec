"""Building blocks: column roles, profiles, the feature state, clustering, scoring, layout."""
