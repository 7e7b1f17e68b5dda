"""Job runners by query name, for parametrised tests."""

from ledgerlake.plans import checked_sql, closing, employment, expenses, ledger, orders, quality, settlements, snapshot, staff, treasury
from ledgerlake.streaming import balances

RUNNERS = {
    "statement_by_line": ledger.run_statement_by_line,
    "statement": ledger.run_statement,
    "statement_by_status": ledger.run_statement_by_status,
    "posted_statement": ledger.run_posted_statement,
    "statement_totals": ledger.run_statement_totals,
    "posted_statement_totals": ledger.run_posted_statement_totals,
    "status_statement_totals": ledger.run_status_statement_totals,
    "balances_as_of": ledger.run_balances_as_of,
    "balances_total_as_of": ledger.run_balances_total_as_of,
    "balances_by_month_end": ledger.run_balances_by_month_end,
    "employee_names": ledger.run_employee_names,
    "advances": ledger.run_advances,
    "repeated_document_numbers": ledger.run_repeated_document_numbers,
    "formatted_statement_export": ledger.run_formatted_statement_export,
    "advance_count": ledger.run_advance_count,
    "advances_per_area": ledger.run_advances_per_area,
    "distinct_areas": ledger.run_distinct_areas,
    "advances_per_employee": ledger.run_advances_per_employee,
    "monthly_trend": ledger.run_monthly_trend,
    "top_advance_employee": ledger.run_top_advance_employee,
    "treasury_report": treasury.run_treasury_report,
    "treasury_report_simple": treasury.run_treasury_report_simple,
    "payment_batch": treasury.run_payment_batch,
    "payment_batch_totals": treasury.run_payment_batch_totals,
    "treasury_totals": treasury.run_treasury_totals,
    "selection_issues": treasury.run_selection_issues,
    "expense_detail": expenses.run_expense_detail,
    "allocation_export": expenses.run_allocation_export,
    "work_order_costs": expenses.run_work_order_costs,
    "work_order_summary": expenses.run_work_order_summary,
    "publish_work_order_reports": expenses.run_publish_work_order_reports,
    "reports_per_month": expenses.run_reports_per_month,
    "spend_per_employee": expenses.run_spend_per_employee,
    "expense_lines_with_charge": expenses.run_expense_lines_with_charge,
    "reports_above_amount": expenses.run_reports_above_amount,
    "top_spend_categories": expenses.run_top_spend_categories,
    "roster": staff.run_roster,
    "active_roster": staff.run_active_roster,
    "roster_status": staff.run_roster_status,
    "current_contract": staff.run_current_contract,
    "contract_history": staff.run_contract_history,
    "contract_history_keys": staff.run_contract_history_keys,
    "first_hire_dates": staff.run_first_hire_dates,
    "renewal_notices": staff.run_renewal_notices,
    "employee_ages": staff.run_employee_ages,
    "staff_numeric_fields": staff.run_staff_numeric_fields,
    "sheet_header_rows": orders.run_sheet_header_rows,
    "sheet_columns": orders.run_sheet_columns,
    "missing_sheet_columns": orders.run_missing_sheet_columns,
    "clean_orders": orders.run_clean_orders,
    "secondary_orders_mapped": orders.run_secondary_orders_mapped,
    "consolidate_orders": orders.run_consolidate_orders,
    "load_audit": orders.run_load_audit,
    "profile_orders": orders.run_profile_orders,
    "profile_orders_approx": orders.run_profile_orders_approx,
    "order_status_counts": orders.run_order_status_counts,
    "audit_sql_log": checked_sql.run_audit_sql_log,
    "advance_ageing": ledger.run_advance_ageing,
    "streaming_balances": balances.run_streaming_balances,
    "advance_settlements": settlements.run_advance_settlements,
    "erp_quality_check": quality.run_erp_quality_check,
    "employment_periods": employment.run_employment_periods,
    "restated_month_ends": closing.run_restated_month_ends,
    "snapshot_erp_tables": snapshot.run_snapshot_erp_tables,
}
