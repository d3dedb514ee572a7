"""DataFrame operators over keyed record logs."""
