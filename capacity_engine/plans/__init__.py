"""Jobs: operators wired to a landing folder, plus the publishing runs."""
