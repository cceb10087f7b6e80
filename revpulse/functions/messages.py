"""Templates for draft messages and scorecard explanations."""

from pyspark.sql import Column
from pyspark.sql.functions import lit, struct

from revpulse import vocabulary as v
from revpulse.functions.basics import ColumnOrName, column, case_when, map_lookup
from revpulse.functions.display import render_template

# Each intervention playbook is an (action, message template) pair.
SHELFWARE_PLAYBOOK = (
    "Auto-creating Salesforce Ticket for CSM.",
    "Subject: URGENT - Zero Usage Detected for {name}\n"
    "Context: {name} has a contracted ARR of {commit} but has consumed 0 credits over the last 90 days.\n"
    "Playbook: Please initiate the Executive Deployment Audit workflow immediately. "
    "Click here to view the health scorecard.",
)
SPIKE_PLAYBOOK = (
    "Flagging account for Technical Account Manager (TAM) review.",
    "Subject: Adoption Stalled - {name}\n"
    "Context: {name} showed initial usage but has stalled out at {percent} of their 90-day commit.\n"
    "Playbook: TAM to review migration logs to ensure no technical blockers. "
    "CSM to schedule an adoption check-in.",
)
GENERAL_PLAYBOOK = (
    "Routing to General CSM Queue.",
    "Subject: Account Health Warning - {name}\nContext: System flagged {name} for {flag}.",
)

# Subject and body templates for queued outreach actions.
OUTREACH_SUBJECT = "Urgent: Intervention Required for {name}"
OUTREACH_BODIES = {
    "email": (
        "Hi Team,\n\nThe meters of {name} show an adoption anomaly in the last 48 hours. "
        "Please contact the primary admin today and find out what changed."
    ),
    "discount": (
        "Hi Team,\n\n{name} qualifies for a 15% expansion discount for the next renewal. "
        "Please raise it in your next conversation with the customer."
    ),
    "playbook": (
        "Hi Team,\n\nThe 'Stalled Adoption' playbook is now running for {name}. "
        "Its first step is a health check call; please book it with the customer."
    ),
}

# Explanation template for each executive scorecard flag.
EXPLANATIONS = {
    v.ORPHANED_USAGE: "{credits} credits were metered under an id that is no account, so they count nowhere.",
    v.NEW_CUSTOMER: "The contract is too new to be held to the usage gate, so its revenue counts in full.",
    v.SHELFWARE: "No credits were consumed in the window, so none of the revenue is activated.",
    v.SPIKE_AND_DROP: "Use was strong in the previous window and has since fallen to {percent} of the allowance.",
    v.EXPANSION: "A larger contract took over during the year; use stands at {percent} of its allowance.",
    v.HEALTHY: "Use stands at {percent} of the allowance, which activates the whole commit.",
    v.STALLED_ADOPTION: "Use stands at {percent} of the allowance, too little to activate the commit.",
}


def build_intervention(
    flag: Column, name: Column, commit: Column, percent: Column
) -> Column:
    """Build a struct of ``action`` and ``draft`` from the playbook that matches the flag text."""

    def render_playbook(playbook: tuple[str, str]) -> Column:
        action, template = playbook
        draft = render_template(
            template, flag=flag, name=name, commit=commit, percent=percent
        )
        return struct(lit(action).alias("action"), draft.alias("draft"))

    playbooks_by_keyword = {"Shelfware": SHELFWARE_PLAYBOOK, "Spike": SPIKE_PLAYBOOK}
    cases = [
        (flag.contains(keyword), render_playbook(playbook))
        for keyword, playbook in playbooks_by_keyword.items()
    ]
    return case_when(cases, render_playbook(GENERAL_PLAYBOOK))


def select_outreach_template(label: ColumnOrName) -> Column:
    """Map a free-text action label to an outreach template name."""
    label = column(label)
    cases = [
        (label.contains("Email"), "email"),
        (label.contains("Discount"), "discount"),
    ]
    return case_when(cases, "playbook")


def render_outreach_body(template_name: ColumnOrName, name: ColumnOrName) -> Column:
    """Render the named outreach template for an account."""
    return map_lookup(
        template_name,
        {
            key: render_template(body, name=name)
            for key, body in OUTREACH_BODIES.items()
        },
    )


def explain_flag(flag: ColumnOrName, credits: Column, percent: Column) -> Column:
    """Return a one-sentence explanation of a scorecard row's flag."""
    explanations = {
        key: render_template(text, credits=credits, percent=percent)
        for key, text in EXPLANATIONS.items()
    }
    return map_lookup(flag, explanations)
