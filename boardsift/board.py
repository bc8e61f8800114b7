"""Job board configuration: URLs, sign-in wall titles and HTML selectors."""

import json
from dataclasses import dataclass, replace

from boardsift.functions.markup import Selector


@dataclass(frozen=True)
class Board:
    """Configuration profile for a job board. The defaults describe ExampleJobs."""

    # Search URL template; `{keywords}` is the placeholder for the search terms.
    search_url: str = (
        "https://jobs.example.com/jobs/search/"
        "?distance=25&geoId=102454443&keywords={keywords}&location=Singapore&start=0"
    )
    # Exact page titles that identify a sign-in wall.
    wall_titles: tuple[str, ...] = (
        "Sign Up | ExampleJobs",
        "ExampleJobs: Log In or Sign Up",
    )
    # Selectors for the description and criteria elements on a detail page.
    description: Selector = Selector(
        "show-more-less-html__markup show-more-less-html__markup--clamp-after-5 "
        "relative overflow-hidden"
    )
    criterion: Selector = Selector(
        "description__job-criteria-text description__job-criteria-text--criteria",
        tag="span",
    )
    # Headings of the four criteria, in their usual order.
    criterion_labels: tuple[str, ...] = (
        "Seniority level",
        "Employment type",
        "Job function",
        "Industries",
    )
    # Subject of the daily summary email, also used as the last line of the message.
    mail_subject: str = "ExampleJobs Summary"

    def widened(self) -> "Board":
        """Return a copy whose selectors match on their first class only."""
        return replace(
            self,
            description=self.description.widened(),
            criterion=self.criterion.widened(),
        )

    @classmethod
    def from_json(cls, text: str) -> "Board":
        """Parse a profile from a JSON object, using defaults for omitted settings."""

        def parse_setting(value):
            if isinstance(value, dict):
                return Selector(**value)
            return tuple(value) if isinstance(value, list) else value

        return cls(
            **{name: parse_setting(value) for name, value in json.loads(text).items()}
        )


DEFAULT_BOARD = Board()
