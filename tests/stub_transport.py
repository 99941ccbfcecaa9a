"""Made-up search-API answers for the page source tests (no network)."""

import json


def ok_pages(country, category, page):
    # invented postings: two per request, one with NULL location and company objects
    results = [
        {"id": f"{country}-{category}-{page}-1", "title": "Data Engineer", "description": "Python and SQL.",
         "location": {"display_name": "Springfield"}, "company": {"display_name": "Acme"}, "salary_min": 90000,
         "salary_max": 110000, "salary_is_predicted": "0", "created": "2026-05-01T08:00:00Z",
         "category": {"tag": category}, "redirect_url": "https://example.invalid/1", "contract_type": None},
        {"id": f"{country}-{category}-{page}-2", "title": "Accountant", "description": "Excel.",
         "location": None, "company": None, "salary_min": None, "salary_max": None,
         "salary_is_predicted": "1", "created": "2026-05-01", "category": None},
    ]
    return 200, json.dumps({"results": results})


def failing_pages(country, category, page):
    return (503, "try again later") if category == "engineering-jobs" else ok_pages(country, category, page)


def cut_off_pages(country, category, page):
    status, body = ok_pages(country, category, page)
    return status, body[:-40] if category == "accounting-finance-jobs" else body
